-- uses: union_histories
SELECT personID, endTime, artistName, trackName, msPlayed, max(n) AS copies, count(*) AS exports
FROM (
    SELECT * EXCLUDE (platform), count(*) AS n
    FROM union_histories
    WHERE personID IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
