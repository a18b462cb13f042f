-- Fight sides whose character id is null or absent from the roster.
WITH sides AS (
  SELECT fightUUID, source_file, 1 AS side, player1CharacterId AS characterId FROM fights
  UNION ALL
  SELECT fightUUID, source_file, 2 AS side, player2CharacterId AS characterId FROM fights
)
SELECT * FROM sides s
WHERE s.characterId IS NULL OR NOT EXISTS (SELECT 1 FROM characters c WHERE c.id = s.characterId)
