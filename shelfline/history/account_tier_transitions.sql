SELECT month_of(__START_AT) AS move_month, from_tier, to_tier, count(*) AS moves, count(DISTINCT Id) AS accounts
FROM (
    SELECT Id, __START_AT,
        arg_max(tier, list_position(['Small', 'Medium', 'Large', 'Enterprise'], tier)) AS to_tier,
        lag(to_tier) OVER (PARTITION BY Id ORDER BY __START_AT) AS from_tier
    FROM account_versions WHERE NOT IsDeleted AND ends_at > __START_AT GROUP BY Id, __START_AT)
WHERE from_tier <> to_tier GROUP BY ALL
