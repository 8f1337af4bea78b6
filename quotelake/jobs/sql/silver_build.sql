SELECT table_name,
       if(table_name IN ('registry', 'quote_phases', 'follow_ups', 'payments'), 'passed', 'transformed') AS treatment,
       count(id) AS bronze_rows, count(DISTINCT id) AS current_rows,
       CASE table_name WHEN 'quote_items' THEN (SELECT count(*) FROM silver_quote_items)
                       WHEN 'quote_stages' THEN (SELECT count(*) FROM silver_stages)
                       WHEN 'commissions' THEN (SELECT count(*) FROM silver_commissions)
                       ELSE count(DISTINCT id) END AS silver_rows,
       (SELECT bool_and(ok) FROM silver_self_checks) AS approved
FROM source_table_names LEFT JOIN all_versions USING (table_name) GROUP BY table_name
