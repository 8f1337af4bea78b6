WITH phased AS (
    SELECT * REPLACE (coalesce(
        (SELECT t.phase FROM current_quote_phases AS t WHERE t.quote_id = q.id AND entered_at <= '2025-06-30 18:00:00'
         ORDER BY entered_at DESC, t.id DESC LIMIT 1),
        (SELECT t.phase FROM current_quote_phases AS t WHERE t.quote_id = q.id ORDER BY entered_at, t.id LIMIT 1)
    ) AS phase)
    FROM current_quote_headers AS q WHERE registered_at <= '2025-06-30 18:00:00'
)
SELECT id AS quote_id, registered_at, phase,
       if(phase IN (6, 7), finished_at, NULL) AS finished_at, if(phase IN (6, 7), loss_reason_id, NULL) AS loss_reason_id,
       if(cancelled_at <= '2025-06-30 18:00:00', cancelled_at, NULL) AS cancelled_at, gross, net
FROM phased
