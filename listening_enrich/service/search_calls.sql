-- uses: search_queries, search_hit_lists, extract_hit
WITH tries AS (
    SELECT query_text, trackID,
           row_number() OVER (PARTITION BY query_text ORDER BY fetched_at, request_id) AS call_no
    FROM extract_hit
    JOIN search_hit_lists USING (request_id, query_text)
)
SELECT query_text, coalesce(min(call_no), 2)::INT AS calls, count(call_no) = 0 AS failed
FROM search_queries
LEFT JOIN (SELECT * FROM tries WHERE call_no <= 2 AND trackID != 'ERROR') USING (query_text)
GROUP BY query_text
