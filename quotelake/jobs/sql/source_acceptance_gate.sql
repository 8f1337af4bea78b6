WITH checks AS (
    SELECT 'volume' AS family, ok FROM source_volume_checks
    UNION ALL SELECT 'funnel', ok FROM source_funnel_checks
    UNION ALL SELECT 'value', ok FROM source_value_checks
    UNION ALL SELECT 'dirt', ok FROM source_dirt_checks
    UNION ALL SELECT 'integrity', ok FROM source_integrity_checks
), families AS (
    SELECT family, count(*) AS check_count, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed
    FROM checks GROUP BY ALL
)
SELECT unnest(['source', 'staging']) AS target, *, (SELECT bool_and(ok) FROM checks) AS approved FROM families
