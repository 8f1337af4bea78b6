SELECT registered_year, count(*) AS quote_count, count(*) FILTER (differs_from_live_items) AS mismatch_count,
       count(*) FILTER (differs_from_live_items AND NOT differs_from_all_items) AS explained_count
FROM quotes_with_children WHERE cancelled_at IS NULL GROUP BY ALL
