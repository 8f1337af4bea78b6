SELECT normalized_name, count(*) AS record_count, string_agg(full_name, ' | ' ORDER BY id) AS spellings
FROM silver_customers GROUP BY ALL HAVING bool_or(is_duplicate) ORDER BY record_count DESC, normalized_name LIMIT 15
