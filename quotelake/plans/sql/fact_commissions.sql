WITH dated AS (
    SELECT *, regexp_full_match(competence, '\d{4}-(0[1-9]|1[0-2])') AS is_valid FROM current_commissions
)
SELECT c.id AS commission_id, if(is_valid, competence[:4], '-1')::INTEGER AS fact_year,
       if(is_valid, replace(competence, '-', '') || '01', '-1')::INTEGER AS competence_key,
       strftime(assessed_on, '%Y%m%d')::INTEGER AS assessed_key,
       coalesce(strftime(paid_on, '%Y%m%d')::INTEGER, -1) AS paid_key,
       coalesce(c.staff_id, -1) AS seller_key, coalesce(c.partner_id, -1) AS partner_key,
       q.unit_id AS unit_key, q.channel_key, c.commission_type, c.pct, s.expected_pct, c.base_amount, c.amount,
       (s.is_divergent IS TRUE)::INTEGER AS is_divergent, c.is_paid::INTEGER AS is_paid
FROM dated AS c JOIN silver_commissions AS s ON s.id = c.id JOIN scoped_quotes AS q ON q.id = c.quote_id
