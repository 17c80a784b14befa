-- uses: refreshed_tracks
SELECT track_id AS trackID, title, search_rank, coalesce(len(artists), 0)::INT AS credits,
       artists[1].artist_id AS artistID, change
FROM refreshed_tracks
