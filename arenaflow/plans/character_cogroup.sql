-- Per 5 s arrival window and character id: (side, fightUUID) list and roster rows, each sorted (nulls first).
WITH sides AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, CAST(coalesce(player1CharacterId, 0) AS INTEGER) AS characterId, 1 AS side, fightUUID FROM fights
  UNION ALL
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, CAST(coalesce(player2CharacterId, 0) AS INTEGER) AS characterId, 2 AS side, fightUUID FROM fights
),
g AS (SELECT window_start, characterId, list({'side': side, 'fightUUID': fightUUID} ORDER BY side, fightUUID) AS sides FROM sides GROUP BY ALL),
r AS (SELECT id, list({'id': id, 'power': power, 'name': name} ORDER BY id, power NULLS FIRST, name NULLS FIRST) AS characters FROM characters GROUP BY id)
SELECT window_start, characterId, sides, coalesce(r.characters, []) AS characters
FROM g LEFT JOIN r ON r.id = g.characterId
