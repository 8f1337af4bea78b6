SELECT seller_id, phase_group, count(*) AS quote_count, sum(gross)::DECIMAL(24, 2) AS gross_total,
       sum(net)::DECIMAL(24, 2) AS net_total
FROM scoped_quotes GROUP BY ALL
