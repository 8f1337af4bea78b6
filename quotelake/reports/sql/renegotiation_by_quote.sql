WITH revisions AS (
    SELECT a.quote_id, a.id, changed_at, new_amount,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order)) // 1000000 AS gap,
           lag(new_amount IGNORE NULLS) OVER in_order AS amount_before
    FROM current_quote_audit AS a JOIN silver_audit_amounts AS s ON s.id = a.id
    WHERE a.field_name = 'vl_total_liquido' AND new_text <> '(criação)'
    WINDOW in_order AS (PARTITION BY a.quote_id ORDER BY changed_at, a.id)
)
SELECT quote_id, count(*) AS revision_count, max(gap) AS longest_gap_seconds,
       first(new_amount ORDER BY changed_at, id) FILTER (new_amount IS NOT NULL) AS first_amount,
       last(new_amount ORDER BY changed_at, id) FILTER (new_amount IS NOT NULL) AS last_amount,
       count(*) FILTER (new_amount < amount_before) AS cut_count
FROM revisions GROUP BY ALL
