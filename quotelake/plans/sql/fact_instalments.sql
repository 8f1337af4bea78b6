SELECT i.id AS instalment_id, i.quote_id, year(i.due_on)::INTEGER AS fact_year,
       strftime(i.due_on, '%Y%m%d')::INTEGER AS due_key,
       coalesce(strftime(s.first_paid_on, '%Y%m%d')::INTEGER, -1) AS paid_key,
       q.customer_key, q.seller_id AS seller_key, q.unit_id AS unit_key, i.payment_form_id AS payment_form_key,
       i.instalment_no, i.receipt_instalments, i.amount, coalesce(s.paid_total, 0) AS paid_total,
       i.is_paid::INTEGER AS is_paid, s.is_overdue::INTEGER AS is_overdue, coalesce(s.days_late, 0) AS days_late
FROM current_instalments AS i JOIN silver_instalments AS s ON s.id = i.id JOIN scoped_quotes AS q ON q.id = i.quote_id
WHERE i.cancelled_on IS NULL AND q.customer_key IS NOT NULL
