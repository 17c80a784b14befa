-- uses: described_plays
SELECT isodow(ended_at)::INT AS weekday, hour(ended_at)::INT AS hour, count(*) AS plays,
       count(DISTINCT personID) AS persons, avg(valence) AS valence, avg(energy) AS energy
FROM described_plays
WHERE found AND ended_at IS NOT NULL
GROUP BY CUBE (weekday, hour)
