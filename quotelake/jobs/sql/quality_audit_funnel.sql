WITH quotes AS (
    SELECT * FROM quotes_with_children
), measured(finding_no, metric) AS (
    SELECT 1, avg(is_sentinel::INTEGER) FROM quotes WHERE in_scope AND phase IN (6, 7)
    UNION ALL SELECT 2, avg(is_early::INTEGER) FROM quotes WHERE in_scope AND phase IN (6, 7)
    UNION ALL SELECT 3, avg((gross = 0)::INTEGER) FROM quotes WHERE in_scope
    UNION ALL SELECT 4, avg(differs_from_live_items::INTEGER) FROM quotes WHERE cancelled_at IS NULL
    UNION ALL SELECT 5, avg(is_duplicate::INTEGER) FROM silver_customers
    UNION ALL SELECT 6, avg((lacks_postcode OR lacks_district)::INTEGER) FROM silver_addresses
    UNION ALL SELECT 7, avg((starts_with(objective, 'Indicação:') IS TRUE)::INTEGER) FROM quotes
    WHERE in_scope AND partner_id IS NULL
      AND channel_id IN (SELECT id FROM current_registry WHERE kind = 'channel' AND subtype = 'OUTROS')
    UNION ALL SELECT 8, avg((NOT has_stage)::INTEGER) FROM quotes WHERE in_scope AND phase = 6
    UNION ALL SELECT 9, avg((NOT has_follow_up)::INTEGER) FROM quotes WHERE in_scope
    UNION ALL SELECT 10, avg((NOT in_scope)::INTEGER) FROM quotes
    UNION ALL SELECT 11, avg((phase = last_entry.phase)::INTEGER) FROM quotes
)
SELECT finding_no, coalesce(metric, 0) AS metric FROM measured
