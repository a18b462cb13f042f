-- Sorted opponents per 5 s end-time window and player 1, late rows dropped.
WITH r AS (
  SELECT *, (to_timestamp(0) + to_milliseconds(endTimestamp)) AS et,
         to_timestamp(floor(endTimestamp / 5000.0) * 5) AS window_start,
         to_timestamp(floor(endTimestamp / 5000.0) * 5 + 5) AS window_end
  FROM fights WHERE endTimestamp IS NOT NULL
),
d AS (SELECT arrived_at, max(et) AS dmax FROM r GROUP BY arrived_at),
wm AS (SELECT arrived_at, max(dmax) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM d)
SELECT window_start, CAST(coalesce(player1Id, 0) AS INTEGER) AS player1Id,
       string_agg(CAST(coalesce(player2Id, 0) AS VARCHAR), ',' ORDER BY coalesce(player2Id, 0)) AS opponents
FROM r JOIN wm USING (arrived_at)
WHERE watermark IS NULL OR window_end > watermark
GROUP BY ALL
