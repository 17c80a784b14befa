-- uses: tracks_with_artists
SELECT artistName, returned_artist, artistID, popularity, count(*) AS pairs,
       count(*) OVER (PARTITION BY artistName) AS outcomes
FROM tracks_with_artists
WHERE trackID NOT IN ('MISSING', 'ERROR')
GROUP BY artistName, returned_artist, artistID, popularity
QUALIFY outcomes > 1
