WITH billed AS (
    SELECT s.* FROM silver_instalments AS s JOIN current_instalments AS i ON i.id = s.id
    WHERE i.receipt_cancelled_on IS NULL
)
SELECT q.id AS quote_id, coalesce(year(closed_at), -1)::INTEGER AS fact_year,
       coalesce(strftime(closed_at, '%Y%m%d')::INTEGER, -1) AS won_key,
       customer_key, unit_id AS unit_key, seller_id AS seller_key, channel_key,
       coalesce(payment_form_id, -1) AS payment_form_key, gross, net, r.item_cost,
       if(gross > 0, net / gross, NULL) AS net_margin, if(net > 0, (net - r.item_cost) / net, NULL) AS cost_margin,
       fees::DECIMAL(24, 2) AS fee_total,
       (SELECT count(*) FROM billed WHERE quote_id = q.id) AS instalment_count,
       (SELECT coalesce(sum(paid_total), 0) FROM billed WHERE quote_id = q.id)::DECIMAL(24, 2) AS received,
       (SELECT coalesce(strftime(min(first_paid_on), '%Y%m%d')::INTEGER, -1) FROM billed WHERE quote_id = q.id)
           AS first_payment_key,
       (SELECT count(*) FROM billed WHERE quote_id = q.id AND is_overdue) AS overdue_count
FROM scoped_quotes AS q JOIN silver_quote_rollups AS r ON r.id = q.id
WHERE phase = 6 AND customer_key IS NOT NULL
