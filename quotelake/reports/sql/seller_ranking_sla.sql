WITH sellers AS (
    SELECT s.title AS seller_title, count(*) AS quote_count, count(*) FILTER (phase = 6) AS won_count,
           count(*) FILTER (phase IN (6, 7)) AS closed
    FROM scoped_quotes AS q JOIN dim_seller AS s ON s.seller_key = q.seller_id AND s.seller_key <> -1
    WHERE registered_year = 2026 GROUP BY ALL
)
SELECT seller_title, (row_number() OVER (ORDER BY won_count DESC, seller_title))::INTEGER AS rank_no,
       quote_count, won_count,
       ((2000 * won_count + closed) // (2 * closed) * 0.1)::DECIMAL(5, 1) AS conversion_pct, conversion_band
FROM sellers JOIN service_levels ON 100 * won_count > above * closed AND 100 * won_count <= up_to * closed
