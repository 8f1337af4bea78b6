SELECT strftime(position_date, '%Y-%m') AS year_month, cut_name, member_key, count(*) AS open_count,
       sum(p.gross)::DECIMAL(24, 2) AS open_gross, sum(p.net)::DECIMAL(24, 2) AS open_net
FROM quotes_at_month_ends AS p JOIN quotes_in_cuts AS c ON c.id = p.id
WHERE p.phase NOT IN (6, 7) AND cut_name IN ('unit', 'seller', 'channel', 'partner') GROUP BY ALL
