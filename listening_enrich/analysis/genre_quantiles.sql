-- uses: hydrate_plays
SELECT genre, feature, count(*) AS plays, quantile_disc(amount, 0.1) AS p10,
       quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.9) AS p90
FROM (SELECT unnest(list_distinct(genres)) AS genre, valence, energy, tempo FROM hydrate_plays)
UNPIVOT (amount FOR feature IN (valence, energy, tempo))
GROUP BY ALL
