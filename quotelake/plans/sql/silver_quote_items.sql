SELECT i.id, quote_id, product_id, p.category_id, line_total, line_cost, cancelled_at IS NOT NULL AS is_cancelled,
       (line_total - coalesce(line_cost, 0))::DECIMAL(24, 2) AS margin_amount
FROM current_quote_items AS i JOIN current_registry AS p ON p.id = i.product_id AND p.kind = 'product'
