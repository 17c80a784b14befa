-- uses: hydrate_plays
SELECT trackID, count(*) AS plays, count(DISTINCT (artistName, trackName)) AS spellings,
       median(msPlayed / duration_ms) AS median_completion,
       avg((msPlayed > duration_ms)::INT) AS overlong_share
FROM hydrate_plays
WHERE msPlayed >= 0 AND duration_ms > 0
GROUP BY ALL
