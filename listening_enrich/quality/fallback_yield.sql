-- uses: counted_matches
SELECT coalesce(['as_given', 'no_apostrophe', 'no_dash'][attempt], lower(trackID)) AS outcome,
       count(*) AS pairs, sum(m.plays) AS plays,
       count(*) / sum(count(*)) OVER () AS pair_share,
       sum(m.plays) / sum(sum(m.plays)) OVER () AS play_share
FROM counted_matches AS m
GROUP BY outcome
