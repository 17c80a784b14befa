-- uses: uploaded_plays, credited_names, output_features
WITH best AS (
    SELECT artistName, trackName, trackID AS found_id, returned_artist, artistID, returned_track
    FROM (SELECT DISTINCT artistName, trackName FROM uploaded_plays),
         LATERAL (VALUES (1, ''), (2, chr(39)), (3, '- ')) AS removals(attempt, removed),
         credited_names
    WHERE artist_key = lower(trim(replace(artistName, removed, ''), ' '))
      AND title_key = lower(trim(replace(trackName, removed, ''), ' '))
    QUALIFY row_number() OVER (
        PARTITION BY artistName, trackName ORDER BY attempt, search_rank NULLS LAST, trackID) = 1
)
SELECT file_name, endTime, artistName, trackName, msPlayed,
       CASE WHEN artistName IS NULL OR trackName IS NULL THEN 'ERROR'
            ELSE coalesce(found_id, 'MISSING') END AS trackID,
       returned_artist, artistID, returned_track, f.* EXCLUDE (trackID),
       genres, popularity, personID
FROM uploaded_plays
LEFT JOIN best USING (artistName, trackName)
LEFT JOIN output_features AS f ON f.trackID = found_id
LEFT JOIN catalog_artists ON artistID = artist_id
