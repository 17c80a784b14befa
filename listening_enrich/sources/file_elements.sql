-- uses: input_files
SELECT file_name, play ->> 'endTime' AS endTime, play ->> 'artistName' AS artistName,
       play ->> 'trackName' AS trackName, (play ->> 'msPlayed')::BIGINT AS msPlayed, personID,
       play ->> 'platform' AS platform
FROM (SELECT file_name, personID, unnest(elements) AS play FROM input_files)
