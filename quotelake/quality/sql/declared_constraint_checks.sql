WITH counted(table_name, constraint_name, violations) AS (
    SELECT 'quote_items', 'quote_id', count(*) FROM current_quote_items WHERE quote_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'quote_phases', 'quote_id', count(*)
    FROM current_quote_phases WHERE quote_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'quote_stages', 'quote_id', count(*)
    FROM current_quote_stages WHERE quote_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'follow_ups', 'quote_id', count(*)
    FROM current_follow_ups WHERE quote_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'quote_audit', 'quote_id', count(*)
    FROM current_quote_audit WHERE quote_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'instalments', 'quote_id', count(*)
    FROM current_instalments WHERE quote_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'commissions', 'quote_id', count(*)
    FROM current_commissions WHERE quote_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'quote_headers', 'customer_id', count(*)
    FROM current_quote_headers WHERE customer_id NOT IN (SELECT id FROM customer_records)
    UNION ALL SELECT 'customer_addresses', 'customer_id', count(*)
    FROM current_customer_addresses WHERE customer_id NOT IN (SELECT id FROM customer_records)
    UNION ALL SELECT 'quote_headers', 'revises_id', count(revises_id)
    FROM current_quote_headers WHERE revises_id NOT IN (SELECT id FROM quote_headers)
    UNION ALL SELECT 'quote_headers', 'seller_id', count(*)
    FROM current_quote_headers WHERE seller_id NOT IN (SELECT id FROM current_registry WHERE kind = 'staff')
    UNION ALL SELECT 'customer_records', 'referrer_id', count(referrer_id)
    FROM current_customer_records WHERE referrer_id NOT IN (SELECT id FROM customer_records)
    UNION ALL SELECT 'quote_items', 'product_id', count(*)
    FROM current_quote_items WHERE product_id NOT IN (SELECT id FROM current_registry WHERE kind = 'product')
    UNION ALL SELECT 'payments', 'instalment_id', count(*)
    FROM current_payments WHERE instalment_id NOT IN (SELECT id FROM instalments)
    UNION ALL SELECT 'customer_records', 'person_type', count(*)
    FROM current_customer_records WHERE person_type NOT IN ('PF', 'PJ')
    UNION ALL SELECT 'customer_addresses', 'address_type', count(*)
    FROM current_customer_addresses WHERE address_type NOT IN ('RESIDENCIA', 'OBRA', 'LITORAL', 'CAMPO', 'COMERCIAL')
    UNION ALL SELECT 'follow_ups', 'contact_type', count(*)
    FROM current_follow_ups WHERE contact_type NOT IN ('LIGACAO', 'WHATSAPP', 'EMAIL', 'VISITA', 'SHOWROOM', 'REUNIAO')
    UNION ALL SELECT 'commissions', 'commission_type', count(*)
    FROM current_commissions WHERE commission_type NOT IN ('VENDEDOR', 'PARCEIRO', '3D', 'SUPERVISOR')
    UNION ALL SELECT 'commissions', 'one_beneficiary', count(*)
    FROM current_commissions WHERE (staff_id IS NULL) = (partner_id IS NULL)
    UNION ALL SELECT 'quote_headers', 'quote_no', count(*) - count(DISTINCT quote_no) FROM current_quote_headers
    UNION ALL SELECT 'instalments', 'receipt_instalment_no', count(*) - count(DISTINCT (receipt_id, instalment_no))
    FROM current_instalments
)
SELECT *, violations = 0 AS ok FROM counted
