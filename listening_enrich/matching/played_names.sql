SELECT artist_name AS artistName, track_name AS trackName FROM plays
