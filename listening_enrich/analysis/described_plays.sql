-- uses: hydrate_plays
SELECT *, trackID NOT IN ('MISSING', 'ERROR') AS found,
       CASE WHEN strftime(try_strptime(endTime, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = endTime
            THEN try_strptime(endTime, '%Y-%m-%d %H:%M') END AS ended_at
FROM hydrate_plays
