-- Sorted opponents of each player 1 per 5 s end-time window.
SELECT to_timestamp(floor(endTimestamp / 5000.0) * 5) AS window_start,
       CAST(coalesce(player1Id, 0) AS INTEGER) AS player1Id,
       string_agg(CAST(coalesce(player2Id, 0) AS VARCHAR), ',' ORDER BY coalesce(player2Id, 0)) AS opponents
FROM fights WHERE endTimestamp IS NOT NULL GROUP BY ALL
