-- uses: all_attempts, credited_names
SELECT artistName, trackName, attempt,
       row_number() OVER (
           PARTITION BY artistName, trackName
           ORDER BY attempt, search_rank NULLS LAST, trackID)::INT AS hit_no,
       trackID, returned_artist, artistID, returned_track, search_rank
FROM all_attempts
JOIN credited_names
  ON artist_key = lower(trim(tried_artist, ' ')) AND title_key = lower(trim(tried_title, ' '))
QUALIFY attempt = min(attempt) OVER (PARTITION BY artistName, trackName)
