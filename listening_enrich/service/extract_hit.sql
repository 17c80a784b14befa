-- uses: search_hit_lists
SELECT request_id, query_text, len(items)::INT AS hits,
       CASE WHEN len(items) = 0 THEN 'MISSING' ELSE coalesce(hit ->> 'id', 'ERROR') END AS trackID,
       hit ->> '$.artists[0].name' AS returned_artist, hit ->> '$.artists[0].id' AS artistID,
       hit ->> 'name' AS returned_track
FROM (
    SELECT *, CASE WHEN (items[1] ->> 'id') IS NOT NULL THEN items[1] END AS hit
    FROM search_hit_lists
)
