-- uses: resolve_by_search, output_features
SELECT end_time AS endTime, artistName, trackName, ms_played AS msPlayed,
       trackID, returned_artist, artistID, returned_track, output_features.* EXCLUDE (trackID),
       genres, popularity, person_id AS personID
FROM plays
JOIN resolve_by_search
  ON artist_name IS NOT DISTINCT FROM artistName AND track_name IS NOT DISTINCT FROM trackName
LEFT JOIN output_features USING (trackID)
LEFT JOIN catalog_artists ON artistID = artist_id
