WITH years AS (
    SELECT registered_year, count(*) AS quote_count, count(*) FILTER (phase = 6) AS won_count,
           count(*) FILTER (phase = 7) AS lost_count, count(*) FILTER (phase NOT IN (6, 7)) AS open_count
    FROM scoped_quotes WHERE registered_year BETWEEN 2024 AND 2026 AND month(registered_at) < 8 GROUP BY ALL
)
SELECT *, ((2001 * won_count + lost_count) // nullif(2 * (won_count + lost_count), 0) * 0.1)::DECIMAL(5, 1)
    AS conversion_pct
FROM years
