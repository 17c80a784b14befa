WITH RECURSIVE credits AS (
    SELECT track_id, unnest(artists).artist_id AS artist_id FROM catalog_tracks
), sources AS (
    SELECT artist_id AS source, list_filter(genres, lambda genre: genre IS NOT NULL)[1] AS genre
    FROM catalog_artists
    WHERE genre IS NOT NULL
), reached(artist_id, source, hops) USING KEY (artist_id) AS (
    SELECT source, source, 0 FROM sources
    UNION ALL
    SELECT there.artist_id, min(source), min(hops) + 1
    FROM reached
    JOIN credits AS here USING (artist_id)
    JOIN credits AS there USING (track_id)
    WHERE there.artist_id NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY ALL
)
SELECT artist_id AS artistID, genre, source AS source_artistID, hops
FROM (SELECT artist_id FROM credits UNION SELECT artist_id FROM catalog_artists)
LEFT JOIN reached USING (artist_id)
LEFT JOIN sources USING (source)
WHERE artist_id IS NOT NULL
