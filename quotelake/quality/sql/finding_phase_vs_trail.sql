SELECT count(*) FILTER (phase = last_entry.phase) AS phase_agrees,
       count(*) FILTER (phase <> last_entry.phase) AS phase_differs,
       count(*) FILTER (phase IN (6, 7) AND finished_at = last_entry.entered_at) AS date_agrees,
       count(*) FILTER (phase IN (6, 7) AND finished_at <> last_entry.entered_at) AS date_differs
FROM quotes_with_children WHERE cancelled_at IS NULL
