-- uses: all_attempts, search_hit_lists, extract_hit
WITH tries AS (
    SELECT extract_hit.*,
           row_number() OVER (PARTITION BY query_text ORDER BY fetched_at, request_id) AS call_no
    FROM extract_hit
    JOIN search_hit_lists USING (request_id, query_text)
), answers AS (
    SELECT * FROM tries
    WHERE call_no <= 2 AND trackID != 'ERROR'
    QUALIFY call_no = min(call_no) OVER (PARTITION BY query_text)
)
SELECT artistName, trackName, coalesce(answers.trackID, 'ERROR') AS trackID,
       returned_artist, artistID, returned_track
FROM all_attempts
LEFT JOIN answers ON query_text = 'artist:' || tried_artist || ' track:' || tried_title
WHERE answers.trackID IS DISTINCT FROM 'MISSING' OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY artistName, trackName)
