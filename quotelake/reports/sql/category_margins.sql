WITH totals AS (
    SELECT fact_year AS registered_year, coalesce(category_key, -1) AS category_key, room_key, count(*) AS item_count,
           sum(line_total)::DECIMAL(24, 2) AS quoted_total,
           coalesce(sum(line_total) FILTER (is_won = 1), 0)::DECIMAL(24, 2) AS sold_total,
           coalesce(sum(line_cost) FILTER (is_won = 1), 0)::DECIMAL(24, 2) AS sold_cost
    FROM fact_quote_items WHERE is_cancelled = 0 GROUP BY ALL
)
SELECT *, (sold_total - sold_cost) / nullif(sold_total, 0) AS cost_margin FROM totals
