SELECT 'dim_' || kind AS dimension_name, id AS registry_id, if(kind = 'phase', sort_order, id) AS member_key,
       title, sort_order
FROM current_registry WHERE kind IN ('unit', 'phase', 'loss_reason', 'stage', 'category', 'room', 'payment_form')
UNION ALL
SELECT dimension_name, -1, -1, title, if(dimension_name = 'dim_stage', 0, NULL)::SMALLINT
FROM (VALUES ('dim_unit', 'Não informada'), ('dim_loss_reason', 'Não se aplica'), ('dim_stage', 'NÃO DEFINIDO'),
             ('dim_room', 'Não informado'), ('dim_payment_form', 'Não informada')) AS special(dimension_name, title)
