WITH years AS (
    SELECT registered_year, count(*) AS closed, count(*) FILTER (phase = 6) AS won, count(*) FILTER (phase = 7) AS lost
    FROM scoped_quotes WHERE phase IN (6, 7) GROUP BY ALL
)
SELECT registered_year, closed AS closed_count,
       ((2000 * won + closed) // (2 * closed) * 0.1)::DECIMAL(5, 1) AS conversion_pct, c.conversion_band,
       ((2000 * lost + closed) // (2 * closed) * 0.1)::DECIMAL(5, 1) AS loss_pct, l.loss_band
FROM years
JOIN service_levels AS c ON 100 * won > c.above * closed AND 100 * won <= c.up_to * closed
JOIN service_levels AS l ON 100 * lost > l.above * closed AND 100 * lost <= l.up_to * closed
