SELECT 1 AS finding_no, count(*) AS affected FROM silver_quotes WHERE is_sentinel
UNION ALL SELECT 2, count(*) FROM silver_quotes WHERE is_early_close
UNION ALL SELECT 3, count(*) FROM silver_quotes WHERE is_zero_value
UNION ALL SELECT 4, count(*) FROM silver_quote_rollups WHERE is_item_mismatch
UNION ALL SELECT 5, count(*) FROM silver_customers WHERE is_duplicate
UNION ALL SELECT 6, count(*) FROM silver_addresses WHERE lacks_postcode OR lacks_district
UNION ALL SELECT 7, count(free_text_partner) FROM silver_quotes
UNION ALL SELECT 8, count(*) FROM silver_quote_rollups WHERE won_without_stages
UNION ALL SELECT 9, count(*) FROM scoped_quotes JOIN silver_quote_rollups USING (id) WHERE follow_up_count = 0
UNION ALL SELECT 10, count(*) FROM silver_quotes WHERE NOT in_scope
UNION ALL SELECT 12, count(*) FROM silver_commissions WHERE is_divergent
UNION ALL SELECT 13, count(*) FROM silver_instalments WHERE is_overdue
UNION ALL SELECT 14, count(new_amount) FROM silver_audit_amounts
UNION ALL SELECT 15, count(*) FROM silver_quote_rollups WHERE won_without_receipt
