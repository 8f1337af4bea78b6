SELECT *, unnest(['all', 'unit', 'seller', 'channel', 'partner', 'customer', 'value_band']) AS cut_name,
       unnest([0, unit_id, seller_id, channel_key, partner_key, coalesce(customer_key, -1), value_band_key])
           AS member_key
FROM scoped_quotes
