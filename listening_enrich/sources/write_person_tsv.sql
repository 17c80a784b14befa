SELECT nullif(nullif(end_time, ''), 'NA') AS endTime,
       nullif(nullif(artist_name, ''), 'NA') AS artistName,
       nullif(nullif(track_name, ''), 'NA') AS trackName,
       ms_played AS msPlayed,
       nullif(nullif(person_id, ''), 'NA') AS personID,
       coalesce(person_id || '_hydrated.tsv', 'hydrated.tsv') AS file_name
FROM plays
