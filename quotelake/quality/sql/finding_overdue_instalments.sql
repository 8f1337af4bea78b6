WITH judged AS (
    SELECT due_on, NOT is_paid AND due_on < (SELECT today FROM business_clock) AS is_overdue,
           EXISTS (SELECT 1 FROM current_payments WHERE instalment_id = i.id AND paid_on > i.due_on + 5) AS is_paid_late
    FROM current_instalments AS i
)
SELECT year(due_on)::INTEGER AS due_year, count(*) AS instalment_count, count(*) FILTER (is_overdue) AS overdue_count,
       count(*) FILTER (is_paid_late) AS paid_late_count
FROM judged GROUP BY ALL
