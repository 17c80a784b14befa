-- uses: input_files
SELECT file_name, personID
FROM input_files
WHERE personID IS NOT NULL
  AND personID || '_hydrated.tsv' NOT IN (SELECT file_name FROM output_files)
