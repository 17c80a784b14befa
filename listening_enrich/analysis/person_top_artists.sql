-- uses: described_plays
SELECT personID,
       row_number() OVER (
           PARTITION BY personID ORDER BY sum(msPlayed) DESC, artistID)::INT AS place,
       artistID, sum(msPlayed) AS ms_played, count(*) AS plays, count(DISTINCT trackID) AS tracks,
       popularity
FROM described_plays
WHERE personID IS NOT NULL AND artistID IS NOT NULL AND msPlayed > 0
GROUP BY personID, artistID, popularity
QUALIFY place <= 10
