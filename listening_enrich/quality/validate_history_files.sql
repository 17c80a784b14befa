-- uses: input_files
WITH counted AS (
    SELECT *, len(elements) AS plays,
           len(list_filter(elements, lambda play:
               (play ->> 'artistName') IS NULL OR (play ->> 'trackName') IS NULL)) AS nameless_plays
    FROM input_files
)
SELECT file_name, personID,
       CASE WHEN NOT is_history THEN 'ignored'
            WHEN malformed THEN 'malformed'
            WHEN plays = 0 THEN 'empty'
            WHEN plays = nameless_plays THEN 'no_names'
            WHEN personID IS NULL THEN 'no_person'
            ELSE 'ok' END AS status,
       plays, nameless_plays
FROM counted
