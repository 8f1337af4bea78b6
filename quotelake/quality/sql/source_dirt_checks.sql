WITH taken AS (
    SELECT * FROM quotes_with_children WHERE in_scope
), measured(check_name, low, high, observed) AS (
    SELECT 'sentinel_close', 0.010, 0.035, avg(is_sentinel::INTEGER) FROM taken WHERE phase IN (6, 7)
    UNION ALL SELECT 'early_close', 0.0005, 0.008, avg(is_early::INTEGER) FROM taken WHERE phase IN (6, 7)
    UNION ALL SELECT 'zero_value', 0.005, 0.030, avg((gross = 0)::INTEGER) FROM taken
    UNION ALL SELECT 'no_follow_up', 0.15, 0.55, avg((NOT has_follow_up)::INTEGER) FROM taken
    UNION ALL SELECT 'won_without_stages', 0.02, 0.20, avg((NOT has_stage)::INTEGER) FROM taken
    WHERE phase = 6 AND registered_at + INTERVAL 60 DAY <= (SELECT now FROM business_clock)
)
SELECT check_name, observed, low::DOUBLE AS band_low, high::DOUBLE AS band_high,
       (observed BETWEEN band_low AND band_high) IS TRUE AS ok
FROM measured
