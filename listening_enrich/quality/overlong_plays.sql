-- uses: hydrate_plays
SELECT endTime, artistName, trackName, msPlayed, personID, trackID, duration_ms,
       msPlayed - duration_ms AS excess_ms
FROM hydrate_plays
WHERE msPlayed > duration_ms
