WITH RECURSIVE chain AS (
    SELECT id, id AS root_id, 0 AS links FROM current_customer_records AS c
    WHERE NOT EXISTS (SELECT 1 FROM current_customer_records AS referrer WHERE referrer.id = c.referrer_id)
    UNION ALL
    SELECT c.id, root_id, links + 1 FROM chain JOIN current_customer_records AS c ON c.referrer_id = chain.id
)
SELECT root_id, count(DISTINCT chain.id) FILTER (links = 1) AS direct_count,
       count(DISTINCT chain.id) AS descendant_count, max(links) AS longest_chain,
       count(q.id) AS sale_count, coalesce(sum(q.net), 0)::DECIMAL(24, 2) AS net_total
FROM chain LEFT JOIN scoped_quotes AS q ON q.customer_id = chain.id AND q.phase = 6
WHERE links > 0 GROUP BY ALL
