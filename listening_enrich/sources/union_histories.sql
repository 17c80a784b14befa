-- uses: file_elements
SELECT end_time AS endTime, artist_name AS artistName, track_name AS trackName,
       ms_played AS msPlayed, person_id AS personID, received_at
FROM plays
UNION ALL BY NAME
SELECT * EXCLUDE (file_name) FROM file_elements
