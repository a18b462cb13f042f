-- One row per 5 s arrival window and fight id: the smallest row by field order.
WITH picked AS (SELECT * FROM (SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp, row_number() OVER (PARTITION BY to_timestamp((epoch_us(arrived_at) // 5000000) * 5), fightUUID ORDER BY player1Id NULLS FIRST, player2Id NULLS FIRST, player1CharacterId NULLS FIRST, player2CharacterId NULLS FIRST, player1CharacterName NULLS FIRST, player2CharacterName NULLS FIRST, player1SkillRate NULLS FIRST, player2SkillRate NULLS FIRST, endTimestamp NULLS FIRST) AS rn FROM fights) WHERE rn = 1)
SELECT window_start, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp FROM picked
