WITH RECURSIVE family AS (
    SELECT id, id AS original_id, 0 AS revision_depth FROM current_quote_headers AS q
    WHERE NOT EXISTS (SELECT 1 FROM current_quote_headers AS revised WHERE revised.id = q.revises_id)
    UNION ALL
    SELECT q.id, original_id, revision_depth + 1 FROM family JOIN current_quote_headers AS q ON q.revises_id = family.id
)
SELECT id AS quote_id, original_id, revision_depth,
       nullif(count(original_id) OVER (PARTITION BY original_id), 0) AS family_size, original_id IS NULL AS is_circular
FROM current_quote_headers LEFT JOIN family USING (id)
