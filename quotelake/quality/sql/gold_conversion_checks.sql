WITH in_star AS (
    SELECT *, max(registered_at) OVER () AS now FROM scoped_quotes WHERE customer_key IS NOT NULL
), measured AS (
    SELECT registered_year AS check_year, count(*) FILTER (phase = 6) / count(*) AS observed FROM in_star
    WHERE phase IN (6, 7) AND (registered_year >= 2026 OR registered_at + INTERVAL 180 DAY <= now) GROUP BY ALL
)
SELECT check_name, check_year, m.observed, band_low, band_high, (m.observed BETWEEN band_low AND band_high) IS TRUE AS ok
FROM source_funnel_checks LEFT JOIN measured AS m USING (check_year) WHERE check_name = 'conversion'
