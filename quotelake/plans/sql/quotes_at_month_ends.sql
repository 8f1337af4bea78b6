-- Every quote in scope at every month end since its registration, with the phase that it had then.
WITH positions AS (
    SELECT max(d)::DATE AS position_date
    FROM (SELECT unnest(generate_series(DATE '2021-01-01', today, INTERVAL 1 DAY)) AS d FROM business_clock)
    GROUP BY date_trunc('month', d)
)
SELECT position_date, q.id, q.unit_id, q.seller_id, q.channel_key, q.partner_key, q.gross, q.net,
       arg_max(t.phase, (t.entered_at, t.id)) AS phase
FROM scoped_quotes AS q
JOIN current_quote_phases AS t ON t.quote_id = q.id
JOIN positions ON position_date >= greatest(q.registered_at, t.entered_at)::DATE
GROUP BY ALL
