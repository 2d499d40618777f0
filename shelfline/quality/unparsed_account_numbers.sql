SELECT column_name, raw_value,
    CASE WHEN to_number(raw_value) IS NULL THEN 'not_a_number'
         WHEN to_number(raw_value) <> floor(to_number(raw_value)) THEN 'fractional'
         ELSE 'out_of_range' END AS reason,
    count(*) AS row_count
FROM (SELECT * FROM bronze_account WHERE __END_AT IS NULL)
    UNPIVOT (raw_value FOR column_name IN (AnnualRevenue, NumberOfEmployees))
WHERE if(column_name = 'AnnualRevenue', to_number(raw_value), to_integer(raw_value)) IS NULL
GROUP BY ALL
