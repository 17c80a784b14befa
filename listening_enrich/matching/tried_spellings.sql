-- uses: all_attempts
SELECT artistName, trackName, min(attempt) AS attempt, tried_artist, tried_title
FROM all_attempts
GROUP BY ALL
