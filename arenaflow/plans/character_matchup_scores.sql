-- Per ordered pair of characters: fights, mean score and both roster names.
WITH names AS (SELECT id, min(name) AS name FROM characters GROUP BY id),
agg AS (
  SELECT CAST(coalesce(player1CharacterId, 0) AS INTEGER) AS player1CharacterId,
         CAST(coalesce(player2CharacterId, 0) AS INTEGER) AS player2CharacterId,
         count(*) AS n_fights, avg((coalesce(player1SkillRate, 0) + coalesce(player2SkillRate, 0)) / 2) AS mean_score
  FROM fights GROUP BY ALL
)
SELECT player1CharacterId, player2CharacterId, coalesce(a.name, '') AS name1, coalesce(b.name, '') AS name2,
       n_fights, mean_score
FROM agg LEFT JOIN names a ON a.id = agg.player1CharacterId
         LEFT JOIN names b ON b.id = agg.player2CharacterId
