-- Per player: sessions of fights at most 30 minutes apart, by the fights' end times.
WITH plays AS (SELECT DISTINCT playerId, fightUUID, t
               FROM (SELECT unnest([player1Id, player2Id]) AS playerId, fightUUID, endTimestamp AS t FROM fights)
               WHERE playerId IS NOT NULL AND t IS NOT NULL),
     marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY playerId ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS opens FROM plays),
     numbered AS (SELECT *, sum(opens) OVER (PARTITION BY playerId ORDER BY t) AS session FROM marked)
SELECT playerId, to_timestamp(0) + to_milliseconds(min(t)) AS session_start,
       to_timestamp(0) + to_milliseconds(max(t)) AS session_end, count(DISTINCT fightUUID) AS n_fights
FROM numbered GROUP BY playerId, session
