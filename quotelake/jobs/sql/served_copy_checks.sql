SELECT table_name, if(starts_with(table_name, 'dim_'), 'all', fact_year::VARCHAR) AS subject,
       row_count AS served_rows, true AS ok
FROM gold_build WHERE row_count > 0
UNION ALL
SELECT fact_name, key_column, fact_rows, ok FROM gold_orphan_checks
