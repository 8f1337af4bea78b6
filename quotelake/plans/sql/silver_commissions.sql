WITH agreed AS (
    SELECT c.*, list_position(['VENDEDOR', 'PARCEIRO', '3D'], commission_type) AS place,
           [q.seller_pct, q.partner_pct, q.designer_pct][place] AS expected_pct
    FROM current_commissions AS c JOIN current_quote_headers AS q ON q.id = c.quote_id
)
SELECT id, quote_id, commission_type, pct, amount, expected_pct,
       if(commission_type = 'SUPERVISOR', false, pct <> expected_pct) AS is_divergent,
       (amount - base_amount::DECIMAL(24, 2) * if(place IS NULL, pct, coalesce(expected_pct, 0)) * 0.01)::DECIMAL(24, 6)
           AS amount_gap
FROM agreed
