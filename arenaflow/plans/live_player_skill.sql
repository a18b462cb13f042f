SELECT coalesce(player1Id, 0) AS player1Id, count(*) AS n_fights, avg(coalesce(player1SkillRate, 0)) AS mean_skill
FROM fights
GROUP BY 1
