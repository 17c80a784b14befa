-- uses: track_matches, distinct_tracks
SELECT m.*, plays, persons
FROM track_matches AS m
JOIN distinct_tracks AS t
  ON m.artistName IS NOT DISTINCT FROM t.artistName AND m.trackName IS NOT DISTINCT FROM t.trackName
