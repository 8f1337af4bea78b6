WITH members AS (
    SELECT c.*, s.district, s.city, s.state_code,
           (SELECT count(*) FROM silver_customers WHERE canonical_id = c.id) AS record_count,
           (SELECT count(*) FROM scoped_quotes WHERE customer_key = c.id) AS quote_count
    FROM current_customer_records AS c JOIN silver_customers AS s ON s.id = c.id AND NOT s.is_duplicate
    UNION ALL BY NAME
    SELECT -1 AS id, 'Não informado' AS full_name, 'N/D' AS person_type, 0 AS record_count, 0 AS quote_count
)
SELECT m.id AS customer_key, full_name, person_type, coalesce(year(registered_at), -1)::INTEGER AS registered_year,
       coalesce(m.district, 'Não informado') AS district, coalesce(m.city, 'Não informada') AS city,
       coalesce(m.state_code, 'N/D') AS state_code,
       coalesce(r.title, 'Não informado') AS channel_title, coalesce(r.subtype, 'N/D') AS channel_group,
       referrer_id IS NOT NULL AS by_customer, partner_id IS NOT NULL AS by_partner,
       record_count, quote_count, quote_count > 1 AS is_recurrent
FROM members AS m LEFT JOIN current_registry AS r ON r.id = m.channel_id AND r.kind = 'channel'
