SELECT i.id AS item_id, q.id AS quote_id, q.registered_year AS fact_year,
       strftime(q.registered_at, '%Y%m%d')::INTEGER AS registered_key,
       q.unit_id AS unit_key, q.seller_id AS seller_key, q.channel_key, q.phase,
       i.product_id AS product_key, s.category_id AS category_key, coalesce(i.room_id, -1) AS room_key,
       i.quantity, i.unit_price, i.line_total, coalesce(i.line_cost, 0) AS line_cost, s.margin_amount,
       s.is_cancelled::INTEGER AS is_cancelled, (q.phase = 6)::INTEGER AS is_won
FROM current_quote_items AS i JOIN silver_quote_items AS s ON s.id = i.id JOIN scoped_quotes AS q ON q.id = i.quote_id
