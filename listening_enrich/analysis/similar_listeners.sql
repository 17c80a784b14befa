-- uses: audiences
SELECT a.personID, b.personID AS other_personID, count(*) AS shared,
       shared / (a.artists + b.artists - shared) AS jaccard
FROM audiences AS a
JOIN audiences AS b ON a.artistID = b.artistID AND a.personID < b.personID
GROUP BY a.personID, b.personID, a.artists, b.artists
HAVING jaccard >= 0.4
