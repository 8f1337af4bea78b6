SELECT i.id AS instalment_id, i.quote_id, i.due_on, i.amount, count(p.id) AS payment_count,
       coalesce(sum(p.amount), 0)::DECIMAL(24, 2) AS paid_total, min(p.paid_on) AS first_paid_on,
       (i.amount - paid_total)::DECIMAL(24, 2) AS balance
FROM current_instalments AS i LEFT JOIN current_payments AS p ON p.instalment_id = i.id
WHERE i.cancelled_on IS NULL GROUP BY i.id, i.quote_id, i.due_on, i.amount
