-- Sorted opponents per 5 s arrival window and player 1, placed in the enclosing 10 s window.
WITH g AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS w5, CAST(coalesce(player1Id, 0) AS INTEGER) AS player1Id,
         string_agg(CAST(coalesce(player2Id, 0) AS VARCHAR), ',' ORDER BY coalesce(player2Id, 0)) AS opponents
  FROM fights GROUP BY ALL
)
SELECT to_timestamp((epoch_us(w5) // 10000000) * 10) AS window_start, player1Id, opponents,
       CAST(player1Id AS VARCHAR) || ' | ' || opponents AS line
FROM g
