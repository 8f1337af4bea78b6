SELECT 'registry' AS table_name, id, row_version, loaded_at FROM registry
UNION ALL SELECT 'customer_records', id, row_version, loaded_at FROM customer_records
UNION ALL SELECT 'customer_addresses', id, row_version, loaded_at FROM customer_addresses
UNION ALL SELECT 'quote_headers', id, row_version, loaded_at FROM quote_headers
UNION ALL SELECT 'quote_items', id, row_version, loaded_at FROM quote_items
UNION ALL SELECT 'quote_phases', id, row_version, loaded_at FROM quote_phases
UNION ALL SELECT 'quote_stages', id, row_version, loaded_at FROM quote_stages
UNION ALL SELECT 'follow_ups', id, row_version, loaded_at FROM follow_ups
UNION ALL SELECT 'quote_audit', id, row_version, loaded_at FROM quote_audit
UNION ALL SELECT 'instalments', id, row_version, loaded_at FROM instalments
UNION ALL SELECT 'payments', id, row_version, loaded_at FROM payments
UNION ALL SELECT 'commissions', id, row_version, loaded_at FROM commissions
