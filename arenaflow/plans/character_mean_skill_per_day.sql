-- Per UTC day and character: sides played, mean skill, and the roster name.
WITH names AS (SELECT id, min(name) AS name FROM characters GROUP BY id),
sides AS (
  SELECT (DATE '1970-01-01' + CAST(floor(endTimestamp / 86400000.0) AS INTEGER)) AS day, CAST(coalesce(player1CharacterId, 0) AS INTEGER) AS characterId,
         coalesce(player1SkillRate, 0) AS rate FROM fights WHERE endTimestamp IS NOT NULL
  UNION ALL
  SELECT (DATE '1970-01-01' + CAST(floor(endTimestamp / 86400000.0) AS INTEGER)) AS day, CAST(coalesce(player2CharacterId, 0) AS INTEGER) AS characterId,
         coalesce(player2SkillRate, 0) AS rate FROM fights WHERE endTimestamp IS NOT NULL
),
agg AS (SELECT day, characterId, count(*) AS sides, avg(rate) AS mean_skill FROM sides GROUP BY ALL)
SELECT day, characterId, coalesce(n.name, '') AS name, sides, mean_skill
FROM agg LEFT JOIN names n ON n.id = agg.characterId
