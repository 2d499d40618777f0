SELECT Id, strip_title(Name) AS Name, strip(Industry) AS Industry, strip(Type) AS Type,
    __START_AT AS version_start
FROM (
    SELECT * FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY __START_AT DESC, ends_at DESC, tie DESC) = 1)
WHERE __END_AT IS NULL AND is_kept
