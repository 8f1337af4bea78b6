SELECT commission_type, count(*) AS commission_count, count(*) FILTER (is_divergent) AS divergent_count
FROM silver_commissions GROUP BY ALL
