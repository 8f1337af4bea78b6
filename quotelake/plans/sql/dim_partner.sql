SELECT id AS partner_key, if(subtype = 'ESCRITORIO', 'Escritório de arquitetura', 'Construtora') AS partner_type,
       title, district, default_pct, started_on, year(started_on)::INTEGER AS start_year, is_active,
       (SELECT s.title FROM current_registry AS s WHERE s.id = p.seller_id AND s.kind = 'staff') AS seller_title
FROM current_registry AS p WHERE kind = 'partner'
UNION ALL BY NAME
SELECT *, title AS partner_type, -1 AS start_year, false AS is_active
FROM (VALUES (-1, 'Sem parceiro'), (-2, 'Outros / não cadastrado')) AS special(partner_key, title)
