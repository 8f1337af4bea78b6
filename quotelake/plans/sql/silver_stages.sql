SELECT s.id, quote_id, r.title AS stage_title, r.sort_order AS stage_order, due_on,
       CASE WHEN cancelled_at IS NOT NULL THEN false
            WHEN finished_at IS NOT NULL THEN finished_at::DATE > due_on
            ELSE due_on < (SELECT today FROM business_clock) END AS is_late
FROM current_quote_stages AS s JOIN current_registry AS r ON r.id = s.stage_id AND r.kind = 'stage'
