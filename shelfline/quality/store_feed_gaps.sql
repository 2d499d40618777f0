WITH days AS (
    SELECT store_id, count(*) AS line_count,
        if(ingestion_timestamp::DATE - transaction_ts::DATE BETWEEN 0 AND 3649,
            transaction_ts::DATE, ingestion_timestamp::DATE - 1) AS day
    FROM lines WHERE store_id IS NOT NULL GROUP BY ALL
), stores AS (
    SELECT store_id, sum(line_count) AS all_lines, min(day) AS first_day FROM days GROUP BY ALL
), loads AS (
    SELECT max(ingestion_timestamp)::DATE AS last_load FROM lines
)
SELECT days.store_id, days.day + 1 AS first_silent_day,
    (coalesce(later.day, last_load) - first_silent_day)::INT AS silent_days,
    silent_days * all_lines / (last_load - first_day) AS expected_lines, later.day IS NULL AS still_silent
FROM days
JOIN stores ON stores.store_id = days.store_id
JOIN loads ON true
ASOF LEFT JOIN days AS later ON later.store_id = days.store_id AND days.day < later.day
WHERE silent_days > 0 AND expected_lines >= 20
