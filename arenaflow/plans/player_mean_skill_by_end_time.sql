-- Mean player-1 skill per 5 s end-time window and player 1.
SELECT to_timestamp(floor(endTimestamp / 5000.0) * 5) AS window_start,
       CAST(coalesce(player1Id, 0) AS INTEGER) AS player1Id,
       avg(coalesce(player1SkillRate, 0)) AS mean_skill
FROM fights WHERE endTimestamp IS NOT NULL GROUP BY ALL
