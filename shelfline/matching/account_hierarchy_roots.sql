WITH RECURSIVE links AS (
    SELECT Id, clean_id(ParentId) AS parent FROM accounts
), descent AS (
    SELECT Id, Id AS root_id, 0 AS depth FROM links WHERE parent IS NULL OR parent NOT IN (SELECT Id FROM links)
    UNION ALL
    SELECT links.Id, root_id, depth + 1 FROM descent JOIN links ON links.parent = descent.Id
)
SELECT Id AS account_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size,
    root_id IS NULL AS in_loop
FROM links LEFT JOIN descent USING (Id)
