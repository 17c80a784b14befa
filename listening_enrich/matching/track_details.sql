-- uses: tracks_with_artists, output_features
SELECT * RENAME (genres AS artist_genres, popularity AS artist_pop)
FROM tracks_with_artists
LEFT JOIN (
    SELECT trackID, struct_pack(*COLUMNS(* EXCLUDE (trackID))) AS audio_features
    FROM output_features
) USING (trackID)
