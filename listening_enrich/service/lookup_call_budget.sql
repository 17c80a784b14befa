-- uses: track_matches
WITH scoped AS (
    SELECT 'person' AS scope, person_id AS personID, artist_name, track_name FROM plays
    UNION
    SELECT 'all', NULL, artist_name, track_name FROM plays
)
SELECT scope, personID, count(*) AS pairs,
       sum(CASE trackID WHEN 'MISSING' THEN 3 WHEN 'ERROR' THEN 0 ELSE attempt END) AS search_calls,
       (count(DISTINCT trackID) FILTER (attempt IS NOT NULL) + 99) // 100 AS feature_calls,
       (count(DISTINCT artistID) + 49) // 50 AS artist_calls
FROM scoped
JOIN track_matches
  ON artist_name IS NOT DISTINCT FROM artistName AND track_name IS NOT DISTINCT FROM trackName
GROUP BY scope, personID
UNION ALL
SELECT 'all', NULL, 0, 0, 0, 0 WHERE NOT EXISTS (FROM plays)
