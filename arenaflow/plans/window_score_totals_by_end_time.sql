-- Sum of fight scores per 10 s end-time window.
SELECT to_timestamp(floor(endTimestamp / 10000.0) * 10) AS window_start, sum((coalesce(player1SkillRate, 0) + coalesce(player2SkillRate, 0)) / 2) AS total
FROM fights WHERE endTimestamp IS NOT NULL GROUP BY ALL
