-- uses: resolve_tracks
SELECT 'track' AS kind, trackID AS lookup_id, count(*) AS pairs,
       trackID IN (SELECT track_id FROM audio_features) AS "stored"
FROM resolve_tracks
WHERE trackID NOT IN ('MISSING', 'ERROR')
GROUP BY trackID
UNION ALL
SELECT 'artist', artistID, count(*), artistID IN (SELECT artist_id FROM catalog_artists)
FROM resolve_tracks
WHERE artistID IS NOT NULL
GROUP BY artistID
