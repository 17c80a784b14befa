-- uses: winning_hits
WITH scored AS (
    SELECT hit.*,
           CASE WHEN duration_ms > 0 THEN (
               SELECT count(*) FROM plays
               WHERE artist_name = artistName AND track_name = trackName AND ms_played > duration_ms
           ) END AS overlong
    FROM winning_hits AS hit
    LEFT JOIN audio_features ON trackID = track_id
)
SELECT artistName, trackName, count(*) AS candidates,
       first(scored.trackID ORDER BY hit_no) AS first_trackID,
       first(scored.overlong ORDER BY hit_no) AS first_overlong,
       first(scored.trackID ORDER BY scored.overlong NULLS LAST, hit_no) AS trackID,
       min(scored.overlong) AS overlong
FROM scored
GROUP BY artistName, trackName
HAVING count(*) > 1
