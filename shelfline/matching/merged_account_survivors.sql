WITH RECURSIVE records AS (
    SELECT Id, IsDeleted, if(IsDeleted, clean_id(MasterRecordId), NULL) AS master
    FROM account_versions WHERE __END_AT IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY Id ORDER BY __START_AT DESC, IsDeleted DESC NULLS LAST, master DESC NULLS LAST) = 1
), merged AS (
    SELECT * FROM records WHERE master IS NOT NULL
), chains AS (
    SELECT Id, master AS final_id, 1 AS hops FROM merged WHERE master NOT IN (SELECT Id FROM merged)
    UNION ALL
    SELECT merged.Id, final_id, hops + 1 FROM chains JOIN merged ON merged.master = chains.Id
)
SELECT merged.Id AS account_id,
    CASE WHEN final_id IS NULL THEN 'loop' WHEN final.Id IS NULL THEN 'missing'
         WHEN NOT final.IsDeleted THEN 'resolved' ELSE 'deleted' END AS outcome,
    if(outcome = 'resolved', final_id, NULL) AS survivor_id, hops
FROM merged LEFT JOIN chains USING (Id) LEFT JOIN records AS final ON final.Id = final_id
