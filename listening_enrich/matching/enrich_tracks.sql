-- uses: tracks_with_features
SELECT * EXCLUDE (artist_id)
FROM tracks_with_features
LEFT JOIN catalog_artists ON artistID = artist_id
