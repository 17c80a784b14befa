-- uses: discover_persons
WITH outputs AS (
    SELECT *, file_name[:-14] AS personID FROM output_files WHERE suffix(file_name, '_hydrated.tsv')
)
SELECT personID,
       CASE WHEN file_name IS NULL THEN 'pending'
            WHEN files IS NULL THEN 'orphan'
            ELSE 'done' END AS status,
       coalesce(files, 0) AS input_files,
       status = 'done' AND (size_bytes = 0 OR modified_at < newest_file_at) AS stale
FROM discover_persons
FULL JOIN outputs USING (personID)
