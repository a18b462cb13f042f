-- Per UTC day and skill band of player 1: the number of fights.
SELECT (DATE '1970-01-01' + CAST(floor(endTimestamp / 86400000.0) AS INTEGER)) AS day, CAST(trunc(trunc(coalesce(player1SkillRate, 0) * 100 / 2) * 5 / 100) AS INTEGER) AS band, count(*) AS n
FROM fights WHERE endTimestamp IS NOT NULL GROUP BY ALL
