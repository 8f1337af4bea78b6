WITH judged AS (
    SELECT *, max(row_version) OVER (PARTITION BY table_name, id) AS highest_of_id,
           max(row_version) OVER (PARTITION BY table_name ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
               AS mark_before
    FROM (SELECT DISTINCT * FROM all_versions)
)
SELECT table_name, loaded_at, count(*) AS version_count, mark_before,
       count(*) FILTER (row_version <= mark_before) AS late_versions,
       count(*) FILTER (row_version <= mark_before AND row_version = highest_of_id) AS lost_versions
FROM judged GROUP BY table_name, loaded_at, mark_before
