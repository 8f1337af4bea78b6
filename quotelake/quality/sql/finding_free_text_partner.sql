SELECT coalesce(c.code, 'N/D') AS channel_code, count(*) AS quote_count,
       count(*) FILTER (starts_with(objective, 'Indicação:')) AS free_text_count
FROM scoped_quotes AS q JOIN current_registry AS c ON c.id = q.channel_id AND c.kind = 'channel' GROUP BY ALL
