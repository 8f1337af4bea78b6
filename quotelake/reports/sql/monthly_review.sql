SELECT won_year, count(*) AS sale_count, sum(net)::DECIMAL(24, 2) AS net_total, sum(fees)::DECIMAL(24, 2) AS fee_total
FROM dated_sales WHERE won_year BETWEEN 2024 AND 2026 AND month(won_on) = 8 GROUP BY ALL
