-- uses: described_plays
SELECT personID, count(*) AS plays, sum(msPlayed) AS ms_played,
       weighted_avg(COLUMNS([
           'danceability', 'energy', 'loudness', 'speechiness', 'acousticness', 'instrumentalness',
           'liveness', 'valence', 'tempo']), msPlayed) AS "\0"
FROM described_plays
WHERE found AND personID IS NOT NULL AND msPlayed > 0
GROUP BY personID
