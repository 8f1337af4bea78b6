SELECT s.title AS seller_title, count(*) AS quote_count,
       ((2000 * count(*) FILTER (NOT has_follow_up) + count(*)) // (2 * count(*)) * 0.001)::DECIMAL(5, 3)
           AS no_follow_up_share
FROM quotes_with_children AS q JOIN current_registry AS s ON s.id = q.seller_id AND s.kind = 'staff'
WHERE in_scope GROUP BY ALL HAVING quote_count >= 100
