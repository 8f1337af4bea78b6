SELECT s.id AS seller_key, s.title, s.code AS login, s.subtype AS job_role, u.id AS unit_key, u.code AS unit_code,
       s.started_on, s.ended_on, year(s.started_on)::INTEGER AS start_year, s.ended_on IS NULL AS is_active
FROM current_registry AS s JOIN current_registry AS u ON u.id = s.unit_id AND u.kind = 'unit'
WHERE s.kind = 'staff' AND s.subtype IN ('VENDEDOR', 'SUPERVISOR', 'PROJETISTA_3D')
UNION ALL BY NAME
SELECT -1 AS seller_key, 'Não informado' AS title, 'n/d' AS login, 'N/D' AS job_role, -1 AS unit_key,
       'N/D' AS unit_code, -1 AS start_year, false AS is_active
