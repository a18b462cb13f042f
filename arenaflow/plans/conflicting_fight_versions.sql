-- Fight ids with two or more distinct versions (nulls equal), with row counts and arrival span.
WITH v AS (
  SELECT fightUUID, player1Id, player2Id, player1CharacterId, player2CharacterId,
         player1SkillRate, player2SkillRate, endTimestamp,
         count(*) AS n, min(arrived_at) AS first, max(arrived_at) AS last
  FROM fights GROUP BY ALL
)
SELECT fightUUID, count(*) AS versions, sum(n)::BIGINT AS n_rows,
       min(first) AS first_arrived, max(last) AS last_arrived
FROM v GROUP BY fightUUID HAVING count(*) >= 2
