WITH measured(check_no, deviation) AS (
    SELECT 1, count(*) - count(DISTINCT id) FROM silver_quotes
    UNION ALL SELECT 2, count(*) - (SELECT count(DISTINCT id) FROM quote_headers) FROM silver_quotes
    UNION ALL SELECT 3, count(*) - (SELECT count(DISTINCT id) FROM quote_items) FROM silver_quote_items
    UNION ALL SELECT 4, coalesce(sum(gross), 0) - (SELECT coalesce(sum(gross), 0) FROM current_quote_headers)
    FROM silver_quotes JOIN current_quote_headers USING (id)
    UNION ALL SELECT 5, count(*) - count(closed_at) FROM silver_quotes WHERE phase_group <> 'ABERTO'
    UNION ALL SELECT 6, count(closed_at) FROM silver_quotes WHERE phase_group = 'ABERTO'
    UNION ALL SELECT 7, count(*) FROM silver_quotes WHERE days_to_close < 0
    UNION ALL SELECT 8, count(*) FROM silver_customers
    WHERE canonical_id > id OR canonical_id NOT IN (SELECT id FROM silver_customers)
    UNION ALL SELECT 9, (SELECT count(*) FROM scoped_quotes) - count(*)
    FROM current_quote_headers WHERE quote_type = 1 AND cancelled_at IS NULL
    UNION ALL SELECT 10, count(*) FROM silver_commissions WHERE quote_id NOT IN (SELECT id FROM silver_quotes)
)
SELECT check_no, deviation::DECIMAL(24, 2) AS deviation, deviation = 0 AS ok FROM measured
