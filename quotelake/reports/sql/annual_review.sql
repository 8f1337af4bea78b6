WITH years AS (
    SELECT won_year, count(*) AS sale_count, sum(gross)::DECIMAL(24, 2) AS gross_total,
           sum(net)::DECIMAL(24, 2) AS net_total, sum(fees)::DECIMAL(24, 2) AS fee_total,
           (100 * sum(gross))::HUGEINT AS g, (100 * sum(net))::HUGEINT AS n, (100 * sum(net - item_cost))::HUGEINT AS m
    FROM dated_sales JOIN silver_quote_rollups USING (id) WHERE won_year BETWEEN 2023 AND 2025 GROUP BY ALL
)
SELECT * EXCLUDE (g, n, m),
       (sign(n * g) * ((2000 * abs(n) + abs(g)) // nullif(2 * abs(g), 0))::BIGINT * 0.001)::DECIMAL(20, 3) AS net_margin,
       (sign(m * n) * ((2000 * abs(m) + abs(n)) // nullif(2 * abs(n), 0))::BIGINT * 0.001)::DECIMAL(20, 3) AS cost_margin
FROM years
