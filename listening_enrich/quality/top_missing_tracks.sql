-- uses: counted_matches
SELECT row_number() OVER (ORDER BY plays DESC, artistName, trackName)::INT AS place,
       artistName, trackName, plays, persons
FROM counted_matches
WHERE trackID = 'MISSING'
QUALIFY place <= 100
