WITH cells AS (
    SELECT 'registry' AS table_name, kind || '.' || name AS constraint_name, value
    FROM (UNPIVOT (SELECT kind, COLUMNS('code|title|subtype|_id$')::VARCHAR FROM current_registry) ON * EXCLUDE (kind))
    UNION ALL SELECT 'customer_records', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM current_customer_records) ON *)
    UNION ALL SELECT 'quote_headers', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM current_quote_headers) ON *)
    UNION ALL SELECT 'quote_items', 'room_id', room_id::VARCHAR FROM current_quote_items
    UNION ALL SELECT 'quote_phases', 'phase', phase::VARCHAR FROM current_quote_phases
    UNION ALL SELECT 'quote_stages', 'stage_id', stage_id::VARCHAR FROM current_quote_stages
    UNION ALL SELECT 'follow_ups', 'staff_id', staff_id::VARCHAR FROM current_follow_ups
    UNION ALL SELECT 'instalments', 'payment_form_id', payment_form_id::VARCHAR FROM current_instalments
    UNION ALL SELECT 'payments', 'payment_form_id', payment_form_id::VARCHAR FROM current_payments
    UNION ALL SELECT 'commissions', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM current_commissions) ON *)
), links (table_name, constraint_name, kind) AS (VALUES
    ('registry', 'staff.unit_id', 'unit'), ('registry', 'partner.seller_id', 'staff'),
    ('registry', 'supplier.category_id', 'category'), ('registry', 'product.category_id', 'category'),
    ('registry', 'product.supplier_id', 'supplier'), ('customer_records', 'unit_id', 'unit'),
    ('customer_records', 'channel_id', 'channel'), ('customer_records', 'partner_id', 'partner'),
    ('quote_headers', 'unit_id', 'unit'), ('quote_headers', 'channel_id', 'channel'),
    ('quote_headers', 'partner_id', 'partner'), ('quote_headers', 'phase', 'phase'),
    ('quote_headers', 'payment_form_id', 'payment_form'), ('quote_headers', 'designer_id', 'staff'),
    ('quote_headers', 'supervisor_id', 'staff'), ('quote_headers', 'loss_reason_id', 'loss_reason'),
    ('quote_items', 'room_id', 'room'), ('quote_phases', 'phase', 'phase'), ('quote_stages', 'stage_id', 'stage'),
    ('follow_ups', 'staff_id', 'staff'), ('instalments', 'payment_form_id', 'payment_form'),
    ('payments', 'payment_form_id', 'payment_form'), ('commissions', 'staff_id', 'staff'),
    ('commissions', 'partner_id', 'partner')
), lists (table_name, constraint_name, allowed) AS (VALUES
    ('registry', 'staff.subtype',
     ['VENDEDOR', 'SUPERVISOR', 'PROJETISTA_3D', 'MEDIDOR', 'INSTALADOR', 'GESTOR', 'ADMINISTRATIVO']),
    ('registry', 'channel.subtype', ['ARQUITETOS', 'CONSTRUTORAS', 'INDICACAO_CLIENTE', 'CANAL_PROPRIO', 'OUTROS']),
    ('registry', 'partner.subtype', ['ESCRITORIO', 'CONSTRUTORA']),
    ('registry', 'phase.subtype', ['ABERTO', 'GANHO', 'PERDIDO']),
    ('registry', 'product.subtype', ['UN', 'M2', 'ML', 'M3', 'H', 'VB']),
    ('quote_headers', 'quote_type', ['1', '2', '3', '4'])
), unique_keys AS (
    SELECT 'registry' AS table_name, unnest([
        'unit.code', 'staff.code', 'channel.code', 'product.code', 'phase.title', 'loss_reason.title', 'stage.title',
        'room.title', 'category.title', 'payment_form.title']) AS constraint_name
), members AS (
    SELECT DISTINCT kind, if(kind = 'phase', sort_order, id)::VARCHAR AS member FROM current_registry
), counted AS (
    SELECT table_name, constraint_name, count(value) - count(member) AS violations
    FROM links LEFT JOIN cells USING (table_name, constraint_name)
    LEFT JOIN members ON members.kind = links.kind AND member = value GROUP BY ALL
    UNION ALL
    SELECT table_name, constraint_name, count(*) FILTER (NOT list_contains(allowed, value))
    FROM lists LEFT JOIN cells USING (table_name, constraint_name) GROUP BY ALL
    UNION ALL
    SELECT table_name, constraint_name, count(value) - count(DISTINCT value)
    FROM unique_keys LEFT JOIN cells USING (table_name, constraint_name) GROUP BY ALL
)
SELECT *, violations = 0 AS ok FROM counted
