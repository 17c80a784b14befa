-- uses: popularity_observations
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY artistID ORDER BY observed_at)
              - row_number() OVER (PARTITION BY artistID, popularity ORDER BY observed_at) AS island
    FROM popularity_observations
)
SELECT artistID, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY artistID ORDER BY min(observed_at)) AS valid_to,
       popularity, count(*) AS observations
FROM numbered
GROUP BY artistID, popularity, island
