SELECT 'dim_calendar' AS table_name, 0 AS fact_year, count(*) AS row_count FROM dim_calendar
UNION ALL SELECT 'dim_customer', 0, count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', 0, count(*) FROM dim_seller
UNION ALL SELECT 'dim_partner', 0, count(*) FROM dim_partner
UNION ALL SELECT 'dim_channel', 0, count(*) FROM dim_channel
UNION ALL SELECT 'dim_product', 0, count(*) FROM dim_product
UNION ALL SELECT dimension_name, 0, count(registry_id)
FROM (VALUES ('dim_phase'), ('dim_category')) AS may_be_empty(dimension_name)
FULL JOIN dim_code_lists USING (dimension_name) GROUP BY ALL
UNION ALL VALUES ('dim_value_band', 0, 6), ('dim_sla_band', 0, 10)
UNION ALL SELECT 'fact_quotes', fact_year, count(*) FROM fact_quotes GROUP BY ALL
UNION ALL SELECT 'fact_won_quotes', fact_year, count(*) FROM fact_won_quotes GROUP BY ALL
UNION ALL SELECT 'fact_commissions', fact_year, count(*) FROM fact_commissions GROUP BY ALL
UNION ALL SELECT 'fact_funnel_position', fact_year, count(*) FROM fact_funnel_position GROUP BY ALL
UNION ALL SELECT 'fact_quote_items', fact_year, count(*) FROM fact_quote_items GROUP BY ALL
UNION ALL SELECT 'fact_instalments', fact_year, count(*) FROM fact_instalments GROUP BY ALL
UNION ALL SELECT 'fact_follow_ups', fact_year, count(*) FROM fact_follow_ups GROUP BY ALL
