-- uses: credited_names
SELECT * EXCLUDE (search_rank)
FROM credited_names
QUALIFY row_number() OVER (
    PARTITION BY artist_key, title_key ORDER BY search_rank NULLS LAST, trackID) = 1
