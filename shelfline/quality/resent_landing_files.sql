WITH counted AS (
    SELECT *, (SELECT count(*) FROM csv_records WHERE csv_records.upload_id = uploads.upload_id) AS records
    FROM transaction_files AS uploads
), files AS (
    SELECT file_name, count(*) AS uploads, count(DISTINCT content) > 1 AS was_rewritten,
        arg_min(records, upload_id) AS first_records, arg_max(records, upload_id) AS final_records,
        max(upload_id) AS final_upload, arg_max(content, upload_id) AS final_content
    FROM counted GROUP BY file_name
)
SELECT file_name, uploads, was_rewritten, first_records, final_records,
    if(final_records > 0, nullif(arg_min(file_name, final_upload) OVER (PARTITION BY final_content), file_name), NULL)
        AS copy_of
FROM files QUALIFY was_rewritten OR copy_of IS NOT NULL
