SELECT strftime(position_date, '%Y%m%d')::INTEGER AS position_key, unit_id AS unit_key, seller_id AS seller_key,
       channel_key, partner_key, phase, year(position_date)::INTEGER AS fact_year,
       count(*) AS quote_count, sum(gross)::DECIMAL(24, 2) AS gross, sum(net)::DECIMAL(24, 2) AS net
FROM quotes_at_month_ends GROUP BY ALL
