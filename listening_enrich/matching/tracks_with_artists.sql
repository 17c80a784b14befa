-- uses: resolve_tracks
SELECT * EXCLUDE (artist_id) FROM resolve_tracks LEFT JOIN catalog_artists ON artistID = artist_id
