-- uses: flatten_search_responses
WITH latest AS (
    SELECT trackID AS track_id, name, true AS hit,
           list_transform(artist_ids, lambda id, i: {artist_id: id, artist_name: artist_names[i]})
               AS credits
    FROM flatten_search_responses
    QUALIFY row_number() OVER (
        PARTITION BY trackID ORDER BY fetched_at DESC, request_id DESC, entry_no) = 1
)
SELECT track_id, if(hit, name, old.title) AS title, if(hit, credits, old.artists) AS artists,
       search_rank,
       CASE WHEN old.track_id IS NULL THEN 'inserted'
            WHEN hit AND (name IS DISTINCT FROM old.title
                 OR coalesce(credits, []) IS DISTINCT FROM coalesce(old.artists, [])) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM catalog_tracks AS old
FULL JOIN latest USING (track_id)
