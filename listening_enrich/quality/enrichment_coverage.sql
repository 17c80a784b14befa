-- uses: hydrate_plays
SELECT personID, count(*) AS plays,
       count(*) FILTER (trackID NOT IN ('MISSING', 'ERROR')) AS "matched",
       count(*) FILTER (analysed) AS with_features,
       count(*) FILTER (list_count(genres) > 0) AS with_genres,
       coalesce(sum(msPlayed) FILTER (analysed AND msPlayed > 0), 0)
           / sum(msPlayed) FILTER (msPlayed > 0) AS feature_time_share
FROM (SELECT *, trackID IN (SELECT track_id FROM audio_features) AS analysed FROM hydrate_plays)
GROUP BY ALL
