SELECT address_type, count(*) AS address_count, count(*) - count(postcode) AS no_postcode,
       count(*) - count(district) AS no_district
FROM current_customer_addresses GROUP BY ALL
