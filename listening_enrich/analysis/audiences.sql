-- uses: plays_with_matches
SELECT *, count(*) OVER (PARTITION BY artistID) AS listeners,
       count(*) OVER (PARTITION BY personID) AS artists
FROM (SELECT DISTINCT artistID, personID FROM plays_with_matches)
WHERE artistID IS NOT NULL AND personID IS NOT NULL
