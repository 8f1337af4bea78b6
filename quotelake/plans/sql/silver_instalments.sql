SELECT i.id, i.quote_id, i.due_on, i.amount,
       min(p.paid_on) AS first_paid_on,
       sum(p.amount)::DECIMAL(24, 2) AS paid_total,
       (NOT i.is_paid AND i.cancelled_on IS NULL AND i.due_on < (SELECT today FROM business_clock)) IS TRUE AS is_overdue,
       if(count(p.id) = 0, NULL, greatest(min(p.paid_on) - i.due_on, 0))::INTEGER AS days_late
FROM current_instalments AS i LEFT JOIN current_payments AS p ON p.instalment_id = i.id
GROUP BY i.id, i.quote_id, i.due_on, i.amount, i.is_paid, i.cancelled_on
