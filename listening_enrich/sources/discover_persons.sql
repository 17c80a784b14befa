-- uses: input_files
SELECT personID, count(*) AS files, max(modified_at) AS newest_file_at
FROM input_files
WHERE personID IS NOT NULL
GROUP BY ALL
