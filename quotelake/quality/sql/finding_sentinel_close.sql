SELECT phase, count(*) AS quote_count, count(*) FILTER (is_sentinel) AS sentinel_count
FROM scoped_quotes WHERE phase IN (6, 7) GROUP BY ALL
