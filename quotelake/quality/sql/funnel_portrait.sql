WITH years AS (
    SELECT registered_year, count(*) AS quote_count, count(*) FILTER (phase = 6) AS won_count,
           count(*) FILTER (phase = 7) AS lost_count, count(*) FILTER (phase NOT IN (6, 7)) AS open_count,
           count(*) FILTER (gross = 0) AS zero_value_count, sum(net)::DECIMAL(24, 2) AS net
    FROM scoped_quotes GROUP BY ALL
)
SELECT * EXCLUDE (net),
       ((2001 * won_count + lost_count) // nullif(2 * (won_count + lost_count), 0) * 0.001)::DECIMAL(5, 3) AS conversion,
       round(net * 0.000001, 1)::DECIMAL(20, 1) AS net_millions
FROM years
