WITH years AS (
    SELECT won_year, count(*) AS sale_count, sum(net)::DECIMAL(24, 2) AS net_total
    FROM dated_sales WHERE strftime(won_on, '%m%d') <= (SELECT strftime(today, '%m%d') FROM business_clock)
    GROUP BY ALL
)
SELECT y.*, coalesce(one.net_total, 0) AS prior_year_net, coalesce(two.net_total, 0) AS two_years_net,
       (y.net_total - one.net_total) / nullif(one.net_total, 0) AS growth
FROM years AS y
LEFT JOIN years AS one ON one.won_year = y.won_year - 1
LEFT JOIN years AS two ON two.won_year = y.won_year - 2
