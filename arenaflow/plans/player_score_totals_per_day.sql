-- Per UTC day and player 1: fights and the sum of their scores.
SELECT (DATE '1970-01-01' + CAST(floor(endTimestamp / 86400000.0) AS INTEGER)) AS day, CAST(coalesce(player1Id, 0) AS INTEGER) AS player1Id,
       count(*) AS n_fights, sum((coalesce(player1SkillRate, 0) + coalesce(player2SkillRate, 0)) / 2) AS total
FROM fights WHERE endTimestamp IS NOT NULL GROUP BY ALL
