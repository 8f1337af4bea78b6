SELECT registered_year, count(*) AS won_count, count(*) FILTER (NOT has_stage) AS without_stages,
       count(*) FILTER (NOT has_instalment) AS without_receipt, count(*) FILTER (NOT has_commission) AS without_commission
FROM quotes_with_children WHERE in_scope AND phase = 6 GROUP BY ALL
