SELECT field_name, count(*) AS change_count, min(new_text) AS lowest_text, max(new_text) AS highest_text
FROM current_quote_audit WHERE field_name IN ('vl_total_liquido', 'vl_desconto') GROUP BY ALL
