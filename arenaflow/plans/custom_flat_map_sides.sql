-- Two rows per fight, one per side, keyed by that side's character id (null as 0).
SELECT 1 AS side, CAST(coalesce(player1CharacterId, 0) AS INTEGER) AS characterId, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp FROM fights
UNION ALL
SELECT 2 AS side, CAST(coalesce(player2CharacterId, 0) AS INTEGER) AS characterId, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp FROM fights
