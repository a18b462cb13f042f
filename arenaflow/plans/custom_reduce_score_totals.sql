-- Sum of fight scores per 10 s arrival window.
SELECT to_timestamp((epoch_us(arrived_at) // 10000000) * 10) AS window_start, sum((coalesce(player1SkillRate, 0) + coalesce(player2SkillRate, 0)) / 2) AS total FROM fights GROUP BY ALL
