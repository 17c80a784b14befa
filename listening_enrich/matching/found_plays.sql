-- uses: plays_with_matches
SELECT endTime, artistName, trackName, msPlayed, trackID, artistID, personID
FROM plays_with_matches
WHERE trackID NOT IN ('MISSING', 'ERROR')
