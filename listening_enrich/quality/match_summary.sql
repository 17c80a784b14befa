-- uses: plays_with_matches
SELECT personID, count(*) AS pairs,
       count(*) FILTER (trackID NOT IN ('MISSING', 'ERROR')) AS found,
       count(*) FILTER (trackID = 'MISSING') AS missing,
       count(*) FILTER (trackID = 'ERROR') AS errors
FROM (SELECT DISTINCT personID, artistName, trackName, trackID FROM plays_with_matches)
GROUP BY ALL
