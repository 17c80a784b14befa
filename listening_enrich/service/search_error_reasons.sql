-- uses: all_attempts, extract_hit, resolve_by_search
WITH tries AS (
    SELECT query_text, http_status, trackID,
           row_number() OVER (PARTITION BY query_text ORDER BY fetched_at, request_id) AS call_no
    FROM extract_hit
    JOIN (SELECT DISTINCT request_id, fetched_at, http_status FROM search_responses)
        USING (request_id)
    QUALIFY call_no <= 2
), outcomes AS (
    SELECT query_text AS asked, bool_and(trackID = 'ERROR') AS failed,
           arg_max_null(http_status, call_no) AS http_status
    FROM tries
    GROUP BY ALL
), failures AS (
    SELECT artistName, trackName, attempt, asked, http_status,
           'artist:' || tried_artist || ' track:' || tried_title AS query_text
    FROM all_attempts
    LEFT JOIN outcomes ON asked = 'artist:' || tried_artist || ' track:' || tried_title
    WHERE failed IS NOT FALSE
    QUALIFY attempt = min(attempt) OVER (PARTITION BY artistName, trackName)
)
SELECT artistName, trackName,
       CASE WHEN query_text IS NULL THEN 'null_name'
            WHEN asked IS NULL THEN 'no_answer'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status = 401 THEN 'unauthorized'
            WHEN http_status = 429 THEN 'rate_limit'
            WHEN http_status != 200 THEN 'http_error'
            ELSE 'bad_response' END AS reason,
       CASE WHEN query_text IS NOT NULL THEN attempt END AS attempt,
       query_text, http_status, count(*) AS plays, count(DISTINCT person_id) AS persons
FROM failures
SEMI JOIN resolve_by_search AS resolved
    ON resolved.trackID = 'ERROR'
    AND resolved.artistName IS NOT DISTINCT FROM failures.artistName
    AND resolved.trackName IS NOT DISTINCT FROM failures.trackName
JOIN plays
    ON artist_name IS NOT DISTINCT FROM artistName AND track_name IS NOT DISTINCT FROM trackName
GROUP BY ALL
