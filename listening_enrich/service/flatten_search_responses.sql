-- uses: search_hit_lists
SELECT request_id, entry_no::INT AS entry_no, fetched_at, hit ->> 'id' AS trackID,
       hit ->> 'name' AS name,
       list_transform((hit -> 'artists')::JSON[], lambda artist: artist ->> 'id') AS artist_ids,
       list_transform((hit -> 'artists')::JSON[], lambda artist: artist ->> 'name') AS artist_names
FROM (
    SELECT *, unnest(items) AS hit, generate_subscripts(items, 1) AS entry_no FROM search_hit_lists
)
WHERE trackID IS NOT NULL
