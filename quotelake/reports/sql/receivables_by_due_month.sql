SELECT strftime(s.due_on, '%Y-%m') AS due_month, i.payment_form_id, count(*) AS instalment_count,
       sum(s.amount)::DECIMAL(24, 2) AS due_total, coalesce(sum(paid_total), 0)::DECIMAL(24, 2) AS received_total,
       count(*) FILTER (is_overdue) AS overdue_count,
       coalesce(sum(s.amount) FILTER (is_overdue), 0)::DECIMAL(24, 2) AS overdue_total, avg(days_late) AS mean_days_late
FROM silver_instalments AS s JOIN current_instalments AS i ON i.id = s.id
WHERE i.cancelled_on IS NULL AND i.quote_id IN (SELECT id FROM scoped_quotes) GROUP BY ALL
