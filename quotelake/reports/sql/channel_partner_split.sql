SELECT group_title, count(*) AS quote_count, count(partner_id) AS registered_partner_count,
       count(*) FILTER (partner_id IS NULL AND starts_with(objective, 'Indicação:')) AS free_text_partner_count
FROM scoped_quotes JOIN dim_channel USING (channel_key) GROUP BY ALL
