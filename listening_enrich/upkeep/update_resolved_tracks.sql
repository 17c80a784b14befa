-- uses: plays_with_matches
SELECT artistName, trackName, trackID, returned_artist, artistID, returned_track,
       min(CASE WHEN received_at < '2024-01-01' THEN 1 ELSE 2 END) AS added_in, count(*) AS plays
FROM plays_with_matches
GROUP BY ALL
