-- Every fight with its skill band of player 1.
SELECT CAST(trunc(trunc(coalesce(player1SkillRate, 0) * 100 / 2) * 5 / 100) AS INTEGER) AS band, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp FROM fights
