SELECT id AS quote_id, registered_year AS fact_year, strftime(registered_at, '%Y%m%d')::INTEGER AS registered_key,
       coalesce(strftime(closed_at, '%Y%m%d')::INTEGER, -1) AS closed_key,
       customer_key, partner_key, unit_id AS unit_key, seller_id AS seller_key, channel_key,
       coalesce(loss_reason_id, -1) AS loss_reason_key, coalesce(designer_id, -1) AS designer_key,
       value_band_key, phase, gross, discount, net,
       (phase = 6)::INTEGER AS is_won, (phase = 7)::INTEGER AS is_lost, (phase NOT IN (6, 7))::INTEGER AS is_open,
       ((is_sentinel OR is_early_close) IS TRUE)::INTEGER AS is_date_fixed,
       (id <> first_value(id) OVER (PARTITION BY customer_key ORDER BY registered_at, id))::INTEGER AS is_returning
FROM scoped_quotes WHERE customer_key IS NOT NULL
