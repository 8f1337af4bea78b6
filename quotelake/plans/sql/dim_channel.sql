WITH channels AS (
    SELECT *, coalesce(list_position(['ARQUITETOS', 'CONSTRUTORAS', 'INDICACAO_CLIENTE', 'CANAL_PROPRIO'], subtype), 5)
        AS group_order
    FROM current_registry WHERE kind = 'channel'
)
SELECT id AS channel_key, code, title, subtype AS channel_group,
       ['Arquitetos', 'Construtoras', 'Indicação de clientes', 'Canais próprios', 'Outros'][group_order] AS group_title,
       group_order, if(subtype IS NULL, NULL, group_order <= 2) AS is_partnership
FROM channels
UNION ALL BY NAME
SELECT -1 AS channel_key, 'N/D' AS code, 'Não informado' AS title, 'N/D' AS channel_group,
       'Não informado' AS group_title, 9 AS group_order, false AS is_partnership
