WITH counted(finding_no, population, affected) AS (
    SELECT 12, count(*), count(*) FILTER (is_divergent) FROM silver_commissions WHERE commission_type <> 'SUPERVISOR'
    UNION ALL SELECT 13, count(*), count(*) FILTER (NOT is_paid AND due_on < (SELECT today FROM business_clock))
    FROM current_instalments
    UNION ALL SELECT 14, count(*), count(*) FILTER (new_text <> '(criação)')
    FROM current_quote_audit WHERE field_name IN ('vl_total_liquido', 'vl_desconto')
    UNION ALL SELECT 15, count(*), count(*) FILTER (NOT has_instalment)
    FROM quotes_with_children WHERE in_scope AND phase = 6
)
SELECT *, CASE WHEN finding_no = 14 THEN affected WHEN population = 0 THEN 0 ELSE affected / population END AS metric
FROM counted
