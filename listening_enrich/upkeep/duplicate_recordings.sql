WITH RECURSIVE releases AS (
    SELECT track_id, duration_ms, unnest(artists).artist_id AS artist_id,
           trim(replace(replace(lower(title), chr(39), ''), '- ', ''), ' ') AS core
    FROM catalog_tracks
    JOIN audio_features USING (track_id)
    WHERE duration_ms > 0
), links AS (
    SELECT DISTINCT a.track_id AS here, b.track_id AS there
    FROM releases AS a
    JOIN releases AS b USING (core, artist_id)
    WHERE abs(a.duration_ms - b.duration_ms) <= 2000
), reachable AS (
    SELECT track_id AS trackID, track_id AS other FROM catalog_tracks
    UNION
    SELECT trackID, there FROM reachable JOIN links ON here = other
)
SELECT trackID, min(other) AS recordingID, count(*) AS releases FROM reachable GROUP BY ALL
