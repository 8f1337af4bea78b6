SELECT competence, commission_type, count(*) AS commission_count, sum(base_amount)::DECIMAL(24, 2) AS base_total,
       sum(amount)::DECIMAL(24, 2) AS assessed_total,
       coalesce(sum(amount) FILTER (is_paid), 0)::DECIMAL(24, 2) AS paid_total
FROM current_commissions WHERE quote_id IN (SELECT id FROM scoped_quotes) GROUP BY ALL
