-- Rows a zero-delay 10 s end-time stream drops, with the watermark in force before their delivery.
WITH r AS (
  SELECT *, (to_timestamp(0) + to_milliseconds(endTimestamp)) AS et,
         to_timestamp(floor(endTimestamp / 10000.0) * 10 + 10) AS window_end
  FROM fights WHERE endTimestamp IS NOT NULL
),
d AS (SELECT arrived_at, max(et) AS dmax FROM r GROUP BY arrived_at),
wm AS (SELECT arrived_at, max(dmax) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM d)
SELECT fightUUID, source_file, arrived_at, endTimestamp, window_end, watermark
FROM r JOIN wm USING (arrived_at)
WHERE window_end <= watermark
