-- uses: described_plays, popularity_observations
SELECT personID, endTime, trackID, play.artistID, seen.popularity, observed_at
FROM (SELECT * FROM described_plays WHERE found AND ended_at IS NOT NULL) AS play
ASOF LEFT JOIN popularity_observations AS seen
  ON play.artistID = seen.artistID AND ended_at >= observed_at
