WITH lists AS (
    SELECT DISTINCT request_id, fetched_at,
           CASE WHEN json_valid(response_body) THEN json_extract(response_body, '$[*]') END AS items
    FROM feature_responses
    WHERE http_status = 200
), entries AS (
    SELECT request_id, generate_subscripts(items, 1)::INT AS entry_no, fetched_at,
           unnest(items) AS entry
    FROM lists
)
SELECT request_id, entry_no, fetched_at, entry ->> 'id' AS trackID,
       unnest(from_json(entry, '{
           "danceability": "DOUBLE", "energy": "DOUBLE", "key": "INT", "loudness": "DOUBLE",
           "mode": "INT", "speechiness": "DOUBLE", "acousticness": "DOUBLE",
           "instrumentalness": "DOUBLE", "liveness": "DOUBLE", "valence": "DOUBLE",
           "tempo": "DOUBLE", "type": "TEXT", "duration_ms": "BIGINT", "time_signature": "INT",
           "uri": "TEXT", "track_href": "TEXT", "analysis_url": "TEXT"}'))
FROM entries
WHERE trackID IS NOT NULL
