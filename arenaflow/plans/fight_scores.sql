-- Each fight's score, the mean of both skill rates (null as 0).
SELECT fightUUID, (coalesce(player1SkillRate, 0) + coalesce(player2SkillRate, 0)) / 2 AS score FROM fights
