SELECT rule_name, rule_action, passed_rows, checked - passed_rows AS failed_rows, dropped_rows
FROM (
    SELECT unnest(['valid_account_id', 'valid_account_name', 'not_deleted', 'has_owner', 'recent_creation'])
            AS rule_name,
        unnest(['fail', 'drop', 'drop', 'warn', 'warn']) AS rule_action,
        unnest([count(clean_id(Id)), count(clean_id(Name)), count(*) FILTER (NOT IsDeleted), count(OwnerId),
                count(*) FILTER (year(CreatedDate) >= 2020)]) AS passed_rows,
        count(*) AS checked, count(*) - count(clean_id(Name)) FILTER (NOT IsDeleted) AS dropped_rows
    FROM bronze_account WHERE __END_AT IS NULL)
