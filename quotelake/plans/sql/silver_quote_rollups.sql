WITH live_items AS (
    SELECT * FROM current_quote_items WHERE cancelled_at IS NULL
), counted AS (
    SELECT id, phase, gross, net,
           (SELECT count(*) FROM live_items WHERE quote_id = q.id) AS item_count,
           (SELECT coalesce(sum(line_total), 0) FROM live_items WHERE quote_id = q.id)::DECIMAL(24, 2) AS item_gross,
           (SELECT coalesce(sum(line_cost), 0) FROM live_items WHERE quote_id = q.id)::DECIMAL(24, 2) AS item_cost,
           (SELECT count(*) FROM current_follow_ups WHERE quote_id = q.id) AS follow_up_count,
           (SELECT count(*) FROM current_quote_audit
            WHERE quote_id = q.id AND field_name = 'vl_total_liquido' AND new_text <> '(criação)') AS revision_count,
           (SELECT r.title FROM current_quote_stages AS s JOIN current_registry AS r ON r.id = s.stage_id
            WHERE s.quote_id = q.id AND s.cancelled_at IS NULL AND r.kind = 'stage'
            ORDER BY s.registered_at DESC, s.id DESC LIMIT 1) AS stage_title,
           EXISTS (SELECT 1 FROM current_instalments WHERE quote_id = q.id) AS is_billed
    FROM current_quote_headers AS q
)
SELECT id, item_count, item_gross, item_cost, abs(gross - item_gross) > 0.05 AS is_item_mismatch,
       (net - item_cost)::DECIMAL(24, 2) AS margin_amount, follow_up_count, revision_count,
       coalesce(stage_title, 'NÃO DEFINIDO') AS work_status,
       phase = 6 AND stage_title IS NULL AS won_without_stages,
       phase = 6 AND NOT is_billed AS won_without_receipt
FROM counted
