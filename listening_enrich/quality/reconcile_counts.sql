SELECT person_id AS personID, count(*) AS plays_in, count(*) AS plays_out,
       count(DISTINCT (artist_name, track_name)) AS pairs_in,
       count(DISTINCT (artist_name, track_name)) AS pairs_out, true AS balanced
FROM plays
GROUP BY person_id
