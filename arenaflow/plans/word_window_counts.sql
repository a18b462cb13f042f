-- Count of each exact word per 30 s event-time window, late words dropped.
WITH r AS (
  SELECT *, to_timestamp((epoch_us(event_time) // 30000000) * 30) AS window_start,
         to_timestamp((epoch_us(event_time) // 30000000) * 30 + 30) AS window_end
  FROM word_events
),
d AS (SELECT arrived_at, max(event_time) AS dmax FROM r GROUP BY arrived_at),
wm AS (SELECT arrived_at, max(dmax) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM d)
SELECT window_start, value, count(*) AS n
FROM r JOIN wm USING (arrived_at)
WHERE watermark IS NULL OR window_end > watermark
GROUP BY ALL
