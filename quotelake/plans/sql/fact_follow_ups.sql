SELECT f.id AS follow_up_id, f.quote_id, year(contacted_at)::INTEGER AS fact_year,
       strftime(contacted_at, '%Y%m%d')::INTEGER AS contact_key, f.staff_id AS seller_key, q.unit_id AS unit_key,
       q.channel_key, contact_type, (next_contact_on IS NOT NULL)::INTEGER AS has_next_contact, 1 AS contact_count
FROM current_follow_ups AS f JOIN scoped_quotes AS q ON q.id = f.quote_id
