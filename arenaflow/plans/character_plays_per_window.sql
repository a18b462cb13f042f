-- Per 5 s arrival window and character (null ids as 0): plays on either side, with the roster name.
WITH names AS (SELECT id, min(name) AS name FROM characters GROUP BY id),
sides AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, CAST(coalesce(player1CharacterId, 0) AS INTEGER) AS characterId FROM fights
  UNION ALL
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start, CAST(coalesce(player2CharacterId, 0) AS INTEGER) AS characterId FROM fights
),
plays AS (SELECT window_start, characterId, count(*) AS plays FROM sides GROUP BY ALL)
SELECT window_start, characterId, coalesce(n.name, '') AS name, plays
FROM plays LEFT JOIN names n ON n.id = plays.characterId
