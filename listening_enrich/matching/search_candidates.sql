-- uses: winning_hits
SELECT * EXCLUDE (attempt) FROM winning_hits WHERE attempt = 1
