-- The quotes in scope with their keys. customer_key is null if the customer is missing.
SELECT q.*, s.phase_group, s.closed_at, s.days_to_close, s.is_sentinel, s.is_early_close,
       year(q.registered_at)::INTEGER AS registered_year,
       c.canonical_id AS customer_key,
       coalesce(q.channel_id, -1) AS channel_key,
       CASE WHEN q.partner_id IS NOT NULL THEN q.partner_id
            WHEN starts_with(q.objective, 'Indicação:') THEN -2 ELSE -1 END AS partner_key,
       coalesce(nullif(len(list_filter([0, 20000, 70000, 200000, 400000], lambda edge: gross > edge)), 0), -1)::INTEGER
           AS value_band_key,
       coalesce(q.seller_fee, 0) + coalesce(q.partner_fee, 0) + coalesce(q.designer_fee, 0) AS fees
FROM current_quote_headers AS q
JOIN silver_quotes AS s ON s.id = q.id
LEFT JOIN silver_customers AS c ON c.id = q.customer_id
WHERE s.in_scope
