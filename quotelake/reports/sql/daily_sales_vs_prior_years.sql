WITH sales AS (SELECT strftime(won_on, '%Y%m%d')::INTEGER AS won_key, won_year, net FROM dated_sales)
SELECT calendar_date,
       (SELECT count(*) FROM sales WHERE won_key = date_key) AS sale_count,
       (SELECT coalesce(sum(net), 0) FROM sales WHERE won_key = date_key)::DECIMAL(24, 2) AS net_total,
       (SELECT coalesce(sum(net), 0) FROM sales WHERE won_key = prior_year_key)::DECIMAL(24, 2) AS prior_year_net,
       (SELECT coalesce(sum(net), 0) FROM sales WHERE won_key = two_years_key)::DECIMAL(24, 2) AS two_years_net,
       (SELECT coalesce(sum(net), 0) FROM sales WHERE won_year = year_no AND won_key <= date_key)::DECIMAL(24, 2)
           AS running_net
FROM dim_calendar WHERE is_elapsed
