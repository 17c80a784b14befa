-- uses: file_elements
SELECT * EXCLUDE (platform) FROM file_elements
