-- uses: played_names, winning_hits
SELECT artistName, trackName,
       CASE WHEN artistName IS NULL OR trackName IS NULL THEN 'ERROR'
            ELSE coalesce(hit.trackID, 'MISSING') END AS trackID,
       returned_artist, artistID, returned_track, attempt
FROM (SELECT DISTINCT * FROM played_names)
LEFT JOIN (SELECT * FROM winning_hits WHERE hit_no = 1) AS hit USING (artistName, trackName)
