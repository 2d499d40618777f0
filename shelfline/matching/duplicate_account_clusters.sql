WITH RECURSIVE contacts AS (
    SELECT Id, 'phone' AS kind, regexp_replace(Phone, '[^0-9]', '', 'g') AS contact
    FROM accounts WHERE length(contact) >= 7 AND trim(contact, contact[1]) <> ''
    UNION ALL
    SELECT Id, 'site', rtrim(regexp_replace(lower(strip(Website)), '^(https?://)?(www\.)?', ''), '/') AS contact
    FROM accounts WHERE contact <> ''
), usable AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), reachable AS (
    SELECT Id AS account_id, Id AS other FROM accounts
    UNION
    SELECT account_id, b.Id FROM reachable JOIN usable AS a ON a.Id = other JOIN usable AS b USING (kind, contact)
)
SELECT account_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
