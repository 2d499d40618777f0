WITH RECURSIVE links AS (
    SELECT Id, clean_id(ParentId) AS parent, coalesce(sum(amount_cents), 0) AS own
    FROM accounts LEFT JOIN sales ON account_id = Id GROUP BY ALL
), families AS (
    SELECT Id AS head, Id AS member, own FROM links
    UNION
    SELECT head, Id, links.own FROM families JOIN links ON parent = member
)
SELECT head AS account_id, count(*) AS family_accounts,
    (sum(own) FILTER (member = head))::BIGINT AS own_revenue_cents, sum(own)::BIGINT AS family_revenue_cents
FROM families GROUP BY head
