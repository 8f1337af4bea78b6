WITH entries AS (
    SELECT t.phase, (entered_at::DATE - registered_at::DATE)::DOUBLE AS days
    FROM scoped_quotes AS q JOIN current_quote_phases AS t ON t.quote_id = q.id
), measured(check_name, low, high, observed) AS (
    SELECT 'gross_median', 55000, 110000, quantile_cont(gross::DOUBLE, 0.5) FROM scoped_quotes WHERE gross > 0
    UNION ALL SELECT 'gross_p90', 300000, 650000, quantile_cont(gross::DOUBLE, 0.9) FROM scoped_quotes WHERE gross > 0
    UNION ALL SELECT 'won_net_median', 22000, 80000, quantile_cont(net::DOUBLE, 0.5)
    FROM scoped_quotes WHERE phase = 6 AND net > 0
    UNION ALL SELECT 'discount', 0.07, 0.16, 1 - sum(net) / nullif(sum(gross), 0) FROM scoped_quotes WHERE phase = 6
    UNION ALL SELECT 'seller_fee_share', 0.005, 0.011, sum(seller_fee) / nullif(sum(net), 0)
    FROM scoped_quotes WHERE phase = 6
    UNION ALL SELECT 'days_to_win', 7, 22, quantile_cont(days, 0.5) FROM entries WHERE phase = 6
    UNION ALL SELECT 'days_to_lose', 50, 110, quantile_cont(days, 0.5) FROM entries WHERE phase = 7
    UNION ALL SELECT 'recurrent_share', 0.08, 0.25, avg((quotes > 1)::INTEGER)
    FROM (SELECT count(*) AS quotes FROM scoped_quotes GROUP BY customer_id)
)
SELECT check_name, observed, low::DOUBLE AS band_low, high::DOUBLE AS band_high,
       (observed BETWEEN band_low AND band_high) IS TRUE AS ok
FROM measured
