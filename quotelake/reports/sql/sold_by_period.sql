SELECT period_kind, date_trunc(period_kind, closed_at)::DATE AS period_start, cut_name, member_key,
       count(*) AS sale_count, sum(gross)::DECIMAL(24, 2) AS gross_total, sum(net)::DECIMAL(24, 2) AS net_total,
       max(net) AS largest_net, sum(net) / nullif(sum(gross), 0) AS net_margin,
       avg(net) FILTER (gross <> 0) AS mean_ticket
FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM quotes_in_cuts)
WHERE phase = 6 AND closed_at IS NOT NULL GROUP BY ALL
