WITH measured(check_name, low, high, observed) AS (
    SELECT 'item_mismatch', 0, 0.012, avg(differs_from_live_items::INTEGER)
    FROM quotes_with_children WHERE cancelled_at IS NULL
    UNION ALL SELECT 'close_date_coherent', 0.96, 1, avg(((finished_at IS NOT NULL) = (phase IN (6, 7)))::INTEGER)
    FROM quotes_with_children WHERE cancelled_at IS NULL
    UNION ALL SELECT 'no_items', 0, 0.001, avg((NOT has_item)::INTEGER) FROM quotes_with_children
    UNION ALL SELECT 'won_without_receipt', 0, 0.03, avg((NOT has_instalment)::INTEGER)
    FROM quotes_with_children WHERE in_scope AND phase = 6
    UNION ALL SELECT 'won_without_commission', 0, 0.03, avg((NOT has_commission)::INTEGER)
    FROM quotes_with_children AS q JOIN current_quote_phases AS t ON t.quote_id = q.id
    WHERE in_scope AND q.phase = 6 AND t.phase = 6 AND t.entered_at + INTERVAL 45 DAY <= (SELECT now FROM business_clock)
    UNION ALL SELECT 'phase_matches_trail', 0.999, 1, avg((phase = last_entry.phase)::INTEGER) FROM quotes_with_children
)
SELECT check_name, observed, low::DOUBLE AS band_low, high::DOUBLE AS band_high,
       (observed BETWEEN band_low AND band_high) IS TRUE AS ok
FROM measured
