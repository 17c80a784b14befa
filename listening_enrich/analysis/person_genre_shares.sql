-- uses: described_plays
WITH used AS (
    SELECT personID, msPlayed, if(list_count(genres) > 0, list_distinct(genres), [NULL]) AS split
    FROM described_plays
    WHERE personID IS NOT NULL AND msPlayed > 0
)
SELECT personID, genre, sum(part) AS ms_played,
       sum(part) / sum(sum(part)) OVER (PARTITION BY personID) AS share
FROM (SELECT personID, unnest(split) AS genre, msPlayed / len(split) AS part FROM used)
GROUP BY personID, genre
