-- uses: resolve_tracks
SELECT end_time AS endTime, artistName, trackName, ms_played AS msPlayed, received_at,
       trackID, returned_artist, artistID, returned_track, person_id AS personID
FROM plays
JOIN resolve_tracks
  ON artist_name IS NOT DISTINCT FROM artistName AND track_name IS NOT DISTINCT FROM trackName
