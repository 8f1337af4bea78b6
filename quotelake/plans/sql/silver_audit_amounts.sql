WITH parsed AS (
    SELECT id, quote_id, field_name,
           list_transform(
               [translate(old_text, ',.', '.'), translate(new_text, ',.', '.')],
               lambda plain: if(
                   field_name IN ('vl_total_liquido', 'vl_desconto', 'vl_total_bruto')
                       AND regexp_full_match(plain, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
                   TRY_CAST(plain AS DECIMAL(14, 2)), NULL)) AS amounts
    FROM current_quote_audit
)
SELECT id, quote_id, field_name, amounts[1] AS old_amount, amounts[2] AS new_amount FROM parsed
