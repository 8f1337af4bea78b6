SELECT coalesce(year(closed_at), -1)::INTEGER AS closed_year, phase, coalesce(loss_reason_id, -1) AS loss_reason_key,
       count(*) AS quote_count, sum(net)::DECIMAL(24, 2) AS net_total,
       avg(net) FILTER (gross <> 0) AS mean_ticket, avg(days_to_close) AS mean_days_to_close
FROM scoped_quotes WHERE phase IN (6, 7) GROUP BY ALL
