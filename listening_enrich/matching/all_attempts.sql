-- uses: played_names
SELECT artistName, trackName, attempt,
       replace(artistName, removed, '') AS tried_artist,
       replace(trackName, removed, '') AS tried_title
FROM (SELECT DISTINCT * FROM played_names),
     LATERAL (VALUES (1, ''), (2, chr(39)), (3, '- ')) AS removals(attempt, removed)
