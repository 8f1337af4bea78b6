WITH spelled AS (
    SELECT id, full_name,
           regexp_replace(strip_accents(lower(trim(full_name, ' '))), '\s+', ' ', 'g') AS normalized_name
    FROM current_customer_records
), placed AS (
    SELECT DISTINCT ON (customer_id) * FROM current_customer_addresses ORDER BY customer_id, is_main DESC, id
)
SELECT c.id, full_name, normalized_name,
       min(c.id) OVER (PARTITION BY normalized_name) AS canonical_id,
       canonical_id <> c.id AS is_duplicate,
       district, city, state_code, district IS NULL AS lacks_district
FROM spelled AS c LEFT JOIN placed AS a ON a.customer_id = c.id
