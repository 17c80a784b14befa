SELECT artist_name AS artistName, track_name AS trackName,
       count(*) AS plays, count(DISTINCT person_id) AS persons
FROM plays
GROUP BY ALL
