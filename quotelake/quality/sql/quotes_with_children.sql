SELECT *, quote_type = 1 AND cancelled_at IS NULL AS in_scope, year(registered_at)::INTEGER AS registered_year,
       (finished_at = TIMESTAMP '1900-01-01') IS TRUE AS is_sentinel,
       (finished_at > TIMESTAMP '1900-01-01' AND finished_at < registered_at) IS TRUE AS is_early,
       (SELECT abs(q.gross - coalesce(sum(line_total), 0)) > 0.05 FROM current_quote_items AS i
        WHERE quote_id = q.id AND i.cancelled_at IS NULL) AS differs_from_live_items,
       (SELECT abs(q.gross - coalesce(sum(line_total), 0)) > 0.05 FROM current_quote_items
        WHERE quote_id = q.id) AS differs_from_all_items,
       (SELECT t FROM current_quote_phases AS t WHERE quote_id = q.id ORDER BY entered_at DESC, t.id DESC LIMIT 1)
           AS last_entry,
       id IN (SELECT quote_id FROM current_quote_items) AS has_item,
       id IN (SELECT quote_id FROM current_quote_stages) AS has_stage,
       id IN (SELECT quote_id FROM current_follow_ups) AS has_follow_up,
       id IN (SELECT quote_id FROM current_instalments) AS has_instalment,
       id IN (SELECT quote_id FROM current_commissions) AS has_commission
FROM current_quote_headers AS q
