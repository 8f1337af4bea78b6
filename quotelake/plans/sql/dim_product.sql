SELECT p.id AS product_key, p.code, p.title, c.id AS category_key, c.title AS category_title, c.is_service,
       p.subtype AS measure_unit, p.list_price, p.list_cost,
       (SELECT s.title FROM current_registry AS s WHERE s.id = p.supplier_id AND s.kind = 'supplier') AS supplier_title
FROM current_registry AS p JOIN current_registry AS c ON c.id = p.category_id AND c.kind = 'category'
WHERE p.kind = 'product'
