-- uses: described_plays
WITH used AS (
    SELECT personID, ended_at::DATE AS day, msPlayed, valence, energy
    FROM described_plays
    WHERE found AND personID IS NOT NULL AND msPlayed > 0 AND ended_at IS NOT NULL
), days AS (
    SELECT personID, day, count(*) AS plays, weighted_avg(valence, msPlayed) AS valence,
           weighted_avg(energy, msPlayed) AS energy
    FROM used
    GROUP BY personID, day
)
SELECT *, (
    SELECT weighted_avg(used.valence, msPlayed) FROM used
    WHERE used.personID = days.personID AND used.day BETWEEN days.day - 6 AND days.day
) AS valence_7d
FROM days
