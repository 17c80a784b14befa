-- uses: described_plays
WITH used AS (
    SELECT personID, artistID, popularity, date_trunc('month', ended_at)::DATE AS month,
           min(ended_at) OVER (PARTITION BY personID, artistID) AS first_heard
    FROM described_plays
    WHERE personID IS NOT NULL AND artistID IS NOT NULL AND ended_at IS NOT NULL
)
SELECT personID, month, count(*) AS plays, count(DISTINCT artistID) AS artists,
       count(DISTINCT artistID) FILTER (first_heard >= month) AS new_artists,
       pow(2, entropy(artistID)) AS effective_artists, avg(popularity) AS popularity
FROM used
GROUP BY personID, month
