SELECT DISTINCT lower(trim(credit.artist_name, ' ')) AS artist_key,
       lower(trim(title, ' ')) AS title_key,
       track_id AS trackID, artists[1].artist_name AS returned_artist,
       artists[1].artist_id AS artistID, title AS returned_track, search_rank
FROM (SELECT *, unnest(artists) AS credit FROM catalog_tracks)
WHERE credit.artist_name IS NOT NULL AND title IS NOT NULL
