-- Fights in skill band 4 of player 1, per 5 s arrival window.
SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp FROM fights WHERE CAST(trunc(trunc(coalesce(player1SkillRate, 0) * 100 / 2) * 5 / 100) AS INTEGER) = 4
