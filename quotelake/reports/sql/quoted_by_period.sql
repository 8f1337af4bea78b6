SELECT period_kind, date_trunc(period_kind, registered_at)::DATE AS period_start, cut_name, member_key, phase_group,
       count(*) AS quote_count, sum(gross)::DECIMAL(24, 2) AS gross_total, sum(net)::DECIMAL(24, 2) AS net_total
FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM quotes_in_cuts) GROUP BY ALL
