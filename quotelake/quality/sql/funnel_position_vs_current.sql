WITH placed AS (
    SELECT phase_group AS by_header,
           (SELECT CASE t.phase WHEN 6 THEN 'GANHO' WHEN 7 THEN 'PERDIDO' ELSE 'ABERTO' END
            FROM current_quote_phases AS t
            WHERE t.quote_id = q.id AND entered_at::DATE <= (SELECT today FROM business_clock)
            ORDER BY entered_at DESC, t.id DESC LIMIT 1) AS by_trail
    FROM scoped_quotes AS q
), counted AS (
    SELECT phase_group, (SELECT count(*) FROM placed WHERE by_trail = phase_group) AS position_count,
           (SELECT count(*) FROM placed WHERE by_header = phase_group) AS current_count
    FROM (VALUES ('ABERTO'), ('GANHO'), ('PERDIDO')) AS phase_groups(phase_group)
)
SELECT *, position_count - current_count AS difference FROM counted
