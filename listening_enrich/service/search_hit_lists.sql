SELECT *, CASE WHEN json_type(body, '$.tracks.items') = 'ARRAY'
               THEN json_extract(body, '$.tracks.items[*]') END AS items
FROM (
    SELECT DISTINCT request_id, query_text, fetched_at,
           CASE WHEN http_status = 200 AND json_valid(response_body) THEN response_body END AS body
    FROM search_responses
)
