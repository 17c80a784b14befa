-- uses: resolve_tracks
WITH RECURSIVE leads AS (
    SELECT DISTINCT lower(trim(artistName, ' ')) AS name, artistID
    FROM resolve_tracks
    WHERE artistID IS NOT NULL
), reachable AS (
    SELECT artistID, artistID AS other FROM leads
    UNION
    SELECT reachable.artistID, onward.artistID
    FROM reachable
    JOIN leads AS back ON back.artistID = other
    JOIN leads AS onward ON onward.name = back.name
), members AS (
    SELECT artistID, min(other) AS groupID, count(*) AS artists FROM reachable GROUP BY ALL
)
SELECT *
FROM members
JOIN (
    SELECT groupID, count(DISTINCT name) AS "names"
    FROM members JOIN leads USING (artistID)
    GROUP BY ALL
) USING (groupID)
