-- First kept row per 5 s end-time window and fight id, in delivery order (smallest row within a delivery).
WITH r AS (
  SELECT *, (to_timestamp(0) + to_milliseconds(endTimestamp)) AS et,
         to_timestamp(floor(endTimestamp / 5000.0) * 5) AS window_start,
         to_timestamp(floor(endTimestamp / 5000.0) * 5 + 5) AS window_end
  FROM fights WHERE endTimestamp IS NOT NULL
),
d AS (SELECT arrived_at, max(et) AS dmax FROM r GROUP BY arrived_at),
wm AS (SELECT arrived_at, max(dmax) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM d),
kept AS (SELECT r.* FROM r JOIN wm USING (arrived_at) WHERE watermark IS NULL OR window_end > watermark)
SELECT window_start, fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId, player1CharacterName, player2CharacterName, player1SkillRate, player2SkillRate, endTimestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, fightUUID ORDER BY arrived_at, player1Id NULLS FIRST, player2Id NULLS FIRST, player1CharacterId NULLS FIRST, player2CharacterId NULLS FIRST, player1CharacterName NULLS FIRST, player2CharacterName NULLS FIRST, player1SkillRate NULLS FIRST, player2SkillRate NULLS FIRST, endTimestamp NULLS FIRST) AS rn FROM kept
) WHERE rn = 1
