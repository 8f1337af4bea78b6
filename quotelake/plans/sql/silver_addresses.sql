SELECT id, customer_id, address_type, district, city, postcode, is_main,
       postcode IS NULL AS lacks_postcode, district IS NULL AS lacks_district
FROM current_customer_addresses
