SELECT track_id AS trackID, danceability, energy, musical_key AS "key", loudness,
       musical_mode AS "mode", speechiness, acousticness, instrumentalness, liveness, valence,
       tempo, record_type AS "type", duration_ms, time_signature
FROM audio_features
