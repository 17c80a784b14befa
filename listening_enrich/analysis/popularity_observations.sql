-- uses: flatten_artist_responses
SELECT artistID, fetched_at AS observed_at, popularity
FROM flatten_artist_responses
WHERE popularity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artistID, fetched_at ORDER BY request_id DESC, entry_no) = 1
