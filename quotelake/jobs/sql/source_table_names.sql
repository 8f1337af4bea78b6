SELECT unnest(['registry', 'customer_records', 'customer_addresses', 'quote_headers', 'quote_items', 'quote_phases',
               'quote_stages', 'follow_ups', 'quote_audit', 'instalments', 'payments', 'commissions']) AS table_name
