-- uses: resolve_tracks, resolve_by_search, output_features
-- uses: flatten_feature_responses, flatten_artist_responses
WITH features AS (
    SELECT * EXCLUDE (request_id, entry_no, fetched_at, uri, track_href, analysis_url)
    FROM (FROM output_features UNION ALL BY NAME FROM flatten_feature_responses)
    QUALIFY row_number() OVER (
        PARTITION BY trackID ORDER BY fetched_at DESC NULLS FIRST, request_id DESC, entry_no) = 1
), artists AS (
    SELECT artistID, genres, popularity
    FROM (
        SELECT artist_id AS artistID, genres, popularity FROM catalog_artists
        UNION ALL BY NAME
        FROM flatten_artist_responses
    )
    QUALIFY row_number() OVER (
        PARTITION BY artistID ORDER BY fetched_at DESC NULLS FIRST, request_id DESC, entry_no) = 1
)
SELECT *
FROM (
    SELECT * FROM resolve_tracks WHERE trackID != 'MISSING'
    UNION ALL
    SELECT * FROM resolve_by_search
    SEMI JOIN (SELECT * FROM resolve_tracks WHERE trackID = 'MISSING') USING (artistName, trackName)
)
LEFT JOIN features USING (trackID)
LEFT JOIN artists USING (artistID)
