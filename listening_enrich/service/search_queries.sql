-- uses: all_attempts
SELECT artistName, trackName, min(attempt) AS attempt,
       'artist:' || tried_artist || ' track:' || tried_title AS query_text
FROM all_attempts
WHERE query_text IS NOT NULL
GROUP BY ALL
