WITH entries AS (
    SELECT source_file, ingestion_timestamp, try_cast(_rescued_data AS JSON) AS rescued,
        unnest(json_keys(rescued)) AS column_name
    FROM bronze_transactions
), texts AS (
    SELECT *, rescued ->> column_name AS raw_value FROM entries
)
SELECT column_name, regexp_replace(regexp_replace(raw_value, '\pL+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS rescued_values, count(DISTINCT source_file) AS source_files,
    min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion, min(raw_value) AS example
FROM texts WHERE raw_value IS NOT NULL GROUP BY ALL
