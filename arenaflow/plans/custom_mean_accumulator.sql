-- Mean player-1 skill (null as 0) per 5 s arrival window and player 1 (null as 0).
SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, CAST(coalesce(player1Id, 0) AS INTEGER) AS player1Id,
       avg(coalesce(player1SkillRate, 0)) AS mean_skill
FROM fights GROUP BY ALL
