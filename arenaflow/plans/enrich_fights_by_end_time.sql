-- One row per 5 s end-time window and fight id (smallest row), both names from the roster.
WITH names AS (SELECT id, min(name) AS name FROM characters GROUP BY id),
picked AS (SELECT * FROM (SELECT to_timestamp(floor(endTimestamp / 5000.0) * 5) AS window_start, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp,
   row_number() OVER (PARTITION BY to_timestamp(floor(endTimestamp / 5000.0) * 5), fightUUID ORDER BY player1Id NULLS FIRST, player2Id NULLS FIRST, player1CharacterId NULLS FIRST, player2CharacterId NULLS FIRST, player1CharacterName NULLS FIRST, player2CharacterName NULLS FIRST, player1SkillRate NULLS FIRST, player2SkillRate NULLS FIRST, endTimestamp NULLS FIRST) AS rn
   FROM fights WHERE endTimestamp IS NOT NULL) WHERE rn = 1)
SELECT window_start, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, coalesce(a.name, '') AS player1CharacterName, coalesce(b.name, '') AS player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp
FROM picked LEFT JOIN names a ON a.id = picked.player1CharacterId
            LEFT JOIN names b ON b.id = picked.player2CharacterId
