WITH relations(fact_name, key_column, dimension_name, fact_keys) AS (
    SELECT 'fact_quotes', 'registered_key', 'dim_calendar', list(registered_key::BIGINT) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'closed_key', 'dim_calendar', list(closed_key) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'unit_key', 'dim_unit', list(unit_key) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'seller_key', 'dim_seller', list(seller_key) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'customer_key', 'dim_customer', list(customer_key) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'channel_key', 'dim_channel', list(channel_key) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'partner_key', 'dim_partner', list(partner_key) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'phase', 'dim_phase', list(phase) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'loss_reason_key', 'dim_loss_reason', list(loss_reason_key) FROM fact_quotes
    UNION ALL SELECT 'fact_quotes', 'value_band_key', 'dim_value_band', list(value_band_key) FROM fact_quotes
    UNION ALL SELECT 'fact_won_quotes', 'won_key', 'dim_calendar', list(won_key) FROM fact_won_quotes
    UNION ALL SELECT 'fact_won_quotes', 'payment_form_key', 'dim_payment_form', list(payment_form_key) FROM fact_won_quotes
    UNION ALL SELECT 'fact_commissions', 'competence_key', 'dim_calendar', list(competence_key) FROM fact_commissions
    UNION ALL SELECT 'fact_commissions', 'partner_key', 'dim_partner', list(partner_key) FROM fact_commissions
    UNION ALL SELECT 'fact_funnel_position', 'position_key', 'dim_calendar', list(position_key) FROM fact_funnel_position
    UNION ALL SELECT 'fact_funnel_position', 'phase', 'dim_phase', list(phase) FROM fact_funnel_position
    UNION ALL SELECT 'fact_quote_items', 'product_key', 'dim_product', list(product_key) FROM fact_quote_items
    UNION ALL SELECT 'fact_quote_items', 'room_key', 'dim_room', list(room_key) FROM fact_quote_items
    UNION ALL SELECT 'fact_instalments', 'due_key', 'dim_calendar', list(due_key) FROM fact_instalments
    UNION ALL SELECT 'fact_follow_ups', 'seller_key', 'dim_seller', list(seller_key) FROM fact_follow_ups
), members AS (
    SELECT dimension_name, member_key FROM dim_code_lists
    UNION SELECT 'dim_calendar', date_key FROM dim_calendar
    UNION SELECT 'dim_seller', seller_key FROM dim_seller
    UNION SELECT 'dim_customer', customer_key FROM dim_customer
    UNION SELECT 'dim_channel', channel_key FROM dim_channel
    UNION SELECT 'dim_partner', partner_key FROM dim_partner
    UNION SELECT 'dim_product', product_key FROM dim_product
    UNION SELECT 'dim_value_band', unnest([-1, 1, 2, 3, 4, 5])
), orphans AS (
    SELECT * FROM (SELECT fact_name, key_column, dimension_name, unnest(fact_keys) AS member_key FROM relations)
    ANTI JOIN members USING (dimension_name, member_key)
)
SELECT fact_name, key_column, coalesce(len(any_value(fact_keys)), 0) AS fact_rows,
       count(orphans.dimension_name) AS orphan_rows, orphan_rows = 0 AS ok
FROM relations LEFT JOIN orphans USING (fact_name, key_column) GROUP BY fact_name, key_column
