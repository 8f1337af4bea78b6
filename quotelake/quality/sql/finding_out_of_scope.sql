SELECT quote_type, count(*) - count(cancelled_at) AS active_count, count(cancelled_at) AS cancelled_count
FROM current_quote_headers GROUP BY ALL
