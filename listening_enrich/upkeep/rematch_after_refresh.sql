-- uses: refreshed_tracks, all_attempts, counted_matches
WITH rematched AS (
    SELECT artistName, trackName,
           first(track_id ORDER BY attempt, search_rank NULLS LAST, track_id) AS track_id
    FROM all_attempts
    JOIN (SELECT *, unnest(artists) AS credit FROM refreshed_tracks)
      ON lower(trim(credit.artist_name, ' ')) = lower(trim(tried_artist, ' '))
     AND lower(trim(title, ' ')) = lower(trim(tried_title, ' '))
    GROUP BY artistName, trackName
)
SELECT artistName, trackName, trackID AS old_trackID, coalesce(track_id, 'MISSING') AS new_trackID,
       plays, persons
FROM counted_matches
LEFT JOIN rematched USING (artistName, trackName)
WHERE trackID != 'ERROR' AND trackID != new_trackID
