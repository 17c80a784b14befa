WITH lists AS (
    SELECT DISTINCT request_id, fetched_at,
           CASE WHEN json_valid(response_body)
                THEN json_extract(response_body, '$.artists[*]') END AS items
    FROM artist_responses
    WHERE http_status = 200
)
SELECT request_id, entry_no::INT AS entry_no, fetched_at, entry ->> 'id' AS artistID,
       from_json(entry -> 'genres', '["TEXT"]') AS genres,
       (entry ->> 'popularity')::INT AS popularity
FROM (SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no FROM lists)
WHERE artistID IS NOT NULL
