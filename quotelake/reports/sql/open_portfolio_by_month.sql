SELECT strftime(position_date, '%Y-%m') AS year_month, count(*) AS open_count, sum(net)::DECIMAL(24, 2) AS open_net
FROM quotes_at_month_ends WHERE phase NOT IN (6, 7) GROUP BY ALL
