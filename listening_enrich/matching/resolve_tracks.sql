-- uses: track_matches
SELECT * EXCLUDE (attempt) FROM track_matches
