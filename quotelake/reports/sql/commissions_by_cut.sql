SELECT competence, commission_type, cut_name, member_key, count(*) AS commission_count,
       sum(base_amount)::DECIMAL(24, 2) AS base_total, sum(amount)::DECIMAL(24, 2) AS assessed_total,
       coalesce(sum(amount) FILTER (is_paid), 0)::DECIMAL(24, 2) AS paid_total
FROM current_commissions JOIN quotes_in_cuts AS q ON q.id = quote_id
WHERE cut_name IN ('unit', 'seller', 'channel', 'partner') GROUP BY ALL
