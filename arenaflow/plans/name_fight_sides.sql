-- Each side of each fight named from the roster, per 5 s arrival window.
WITH names AS (SELECT id, min(name) AS name FROM characters GROUP BY id),
sides AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, fightUUID, 1 AS side, player1CharacterId AS raw_id FROM fights
  UNION ALL
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, fightUUID, 2 AS side, player2CharacterId AS raw_id FROM fights
)
SELECT window_start, fightUUID, side, CAST(coalesce(raw_id, 0) AS INTEGER) AS characterId,
       coalesce(n.name, '') AS characterName
FROM sides LEFT JOIN names n ON n.id = sides.raw_id
