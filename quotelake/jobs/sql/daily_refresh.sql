WITH gold_checks AS (
    SELECT ok FROM gold_reconciliation_checks UNION ALL SELECT ok FROM gold_orphan_checks
), stages(stage_no, stage, passes, row_count) AS (
    SELECT 1, 'staging', true, sum(current_rows) FROM silver_build
    UNION ALL SELECT 2, 'bronze', true, sum(current_rows) FROM silver_build
    UNION ALL SELECT 3, 'silver', bool_and(approved), sum(silver_rows) FROM silver_build
    UNION ALL SELECT 4, 'gold', true, sum(row_count) FROM gold_build
    UNION ALL SELECT 5, 'gold_checks', bool_and(ok), count(*) FILTER (NOT ok) FROM gold_checks
    UNION ALL SELECT 6, 'warehouse', true, sum(row_count) FROM gold_build
), judged AS (
    SELECT *, stage_no > min(stage_no) FILTER (NOT passes) OVER () AS is_skipped FROM stages
)
SELECT stage_no, stage, CASE WHEN is_skipped THEN 'skipped' WHEN passes THEN 'ok' ELSE 'failed' END AS status,
       if(is_skipped, NULL, row_count)::BIGINT AS row_count
FROM judged
