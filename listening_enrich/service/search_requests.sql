-- uses: search_queries
SELECT *,
       query_text IN (SELECT query_text FROM search_responses WHERE http_status = 200) AS "stored"
FROM search_queries
