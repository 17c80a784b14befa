-- uses: audiences
SELECT artistID,
       row_number() OVER (
           PARTITION BY artistID ORDER BY jaccard DESC, other_artistID)::INT AS place,
       other_artistID, shared, jaccard
FROM (
    SELECT a.artistID, b.artistID AS other_artistID, count(*) AS shared,
           shared / (a.listeners + b.listeners - shared) AS jaccard
    FROM audiences AS a
    JOIN audiences AS b ON a.personID = b.personID AND a.artistID != b.artistID
    GROUP BY a.artistID, b.artistID, a.listeners, b.listeners
)
WHERE shared >= 2
QUALIFY place <= 10
