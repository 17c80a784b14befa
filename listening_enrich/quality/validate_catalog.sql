WITH credits AS (SELECT track_id, unnest(artists, recursive := true) FROM catalog_tracks)
SELECT 'no_title' AS problem, track_id AS subject_id FROM catalog_tracks WHERE title IS NULL
UNION
SELECT 'no_credit', track_id FROM catalog_tracks
WHERE track_id NOT IN (SELECT track_id FROM credits WHERE artist_name IS NOT NULL)
UNION
SELECT 'no_features', track_id FROM catalog_tracks ANTI JOIN audio_features USING (track_id)
UNION
SELECT 'orphan_features', track_id FROM audio_features ANTI JOIN catalog_tracks USING (track_id)
UNION
SELECT 'bad_duration', track_id FROM audio_features WHERE duration_ms IS NULL OR duration_ms <= 0
UNION
SELECT 'out_of_range', track_id
FROM audio_features UNPIVOT (amount FOR feature IN (
    danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence))
WHERE amount NOT BETWEEN 0 AND 1
UNION
SELECT 'unknown_artist', artist_id FROM credits ANTI JOIN catalog_artists USING (artist_id)
WHERE artist_id IS NOT NULL
