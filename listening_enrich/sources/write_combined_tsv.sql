-- uses: write_person_tsv
SELECT * EXCLUDE (personID, file_name) FROM write_person_tsv
