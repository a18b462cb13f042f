-- Words the 30 s word stream drops, with the watermark in force before their delivery.
WITH r AS (
  SELECT *, to_timestamp((epoch_us(event_time) // 30000000) * 30) AS window_start,
         to_timestamp((epoch_us(event_time) // 30000000) * 30 + 30) AS window_end
  FROM word_events
),
d AS (SELECT arrived_at, max(event_time) AS dmax FROM r GROUP BY arrived_at),
wm AS (SELECT arrived_at, max(dmax) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM d)
SELECT value, event_time, arrived_at, window_end, watermark
FROM r JOIN wm USING (arrived_at)
WHERE window_end <= watermark
