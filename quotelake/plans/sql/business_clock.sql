SELECT max(registered_at) AS now, max(registered_at)::DATE AS today FROM current_quote_headers
