SELECT * EXCLUDE (cut_name) RENAME (member_key AS customer_key)
FROM sold_by_period WHERE cut_name = 'customer'
