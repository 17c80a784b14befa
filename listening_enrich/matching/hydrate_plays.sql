-- uses: plays_with_matches, output_features
SELECT * EXCLUDE (personID, artist_id), personID
FROM plays_with_matches
LEFT JOIN output_features USING (trackID)
LEFT JOIN catalog_artists ON artistID = artist_id
