-- Fights with an odd player 2 id (remainder takes the dividend's sign; null as 0), per 10 s arrival window.
SELECT to_timestamp((epoch_us(arrived_at) // 10000000) * 10) AS window_start, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp
FROM fights
WHERE coalesce(player2Id, 0) % 2 = 1
