WITH instants(label, instant) AS (
    VALUES ('earlier', TIMESTAMP '2026-08-30 18:00:00'), ('later', TIMESTAMP '2026-09-04 18:00:00')
), snapshots AS (
    SELECT label, 'quote_headers' AS table_name, id, if(cancelled_at <= instant, cancelled_at, NULL) AS cancelled_at,
           (SELECT t.phase FROM current_quote_phases AS t WHERE t.quote_id = q.id AND entered_at <= instant
            ORDER BY entered_at DESC, t.id DESC LIMIT 1) AS phase
    FROM current_quote_headers AS q JOIN instants ON registered_at <= instant
    UNION ALL BY NAME
    SELECT label, 'quote_phases' AS table_name, id, if(left_at <= instant, left_at, NULL) AS ended_at
    FROM current_quote_phases JOIN instants ON entered_at <= instant
    UNION ALL BY NAME
    SELECT label, 'quote_stages' AS table_name, id, if(finished_at <= instant, finished_at, NULL) AS ended_at,
           if(cancelled_at <= instant, cancelled_at, NULL) AS cancelled_at
    FROM current_quote_stages JOIN instants ON registered_at <= instant
)
SELECT b.table_name, b.id, if(a.id IS NULL, 'insert', 'update') AS change_type
FROM snapshots AS b LEFT JOIN snapshots AS a ON a.label = 'earlier' AND a.table_name = b.table_name AND a.id = b.id
WHERE b.label = 'later' AND (a.id IS NULL OR a.phase IS DISTINCT FROM b.phase
    OR a.ended_at IS DISTINCT FROM b.ended_at OR a.cancelled_at IS DISTINCT FROM b.cancelled_at)
