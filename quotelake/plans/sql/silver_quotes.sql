SELECT id,
       CASE phase WHEN 6 THEN 'GANHO' WHEN 7 THEN 'PERDIDO' ELSE 'ABERTO' END AS phase_group,
       quote_type = 1 AND cancelled_at IS NULL AS in_scope,
       finished_at,
       finished_at = TIMESTAMP '1900-01-01' AS is_sentinel,
       finished_at > TIMESTAMP '1900-01-01' AND finished_at < registered_at AS is_early_close,
       (SELECT min(entered_at) FROM current_quote_phases AS t
        WHERE t.quote_id = q.id AND t.phase IN (6, 7) AND q.phase IN (6, 7)) AS closed_at,
       (SELECT min(entered_at)::DATE - q.registered_at::DATE FROM current_quote_phases AS t
        WHERE t.quote_id = q.id AND t.phase IN (6, 7) AND q.phase IN (6, 7))::INTEGER AS days_to_close,
       gross = 0 AS is_zero_value,
       if(starts_with(objective, 'Indicação:'),
          trim(regexp_extract(objective, 'Indicação: ([^.]+)\.', 1), ' '), NULL) AS free_text_partner
FROM current_quote_headers AS q
