-- Score totals per 10 s end-time window after dropping rows whose window closed before their delivery.
WITH r AS (
  SELECT *, (to_timestamp(0) + to_milliseconds(endTimestamp)) AS et,
         to_timestamp(floor(endTimestamp / 10000.0) * 10) AS window_start,
         to_timestamp(floor(endTimestamp / 10000.0) * 10 + 10) AS window_end
  FROM fights WHERE endTimestamp IS NOT NULL
),
d AS (SELECT arrived_at, max(et) AS dmax FROM r GROUP BY arrived_at),
wm AS (SELECT arrived_at, max(dmax) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM d)
SELECT window_start, sum((coalesce(player1SkillRate, 0) + coalesce(player2SkillRate, 0)) / 2) AS total
FROM r JOIN wm USING (arrived_at)
WHERE watermark IS NULL OR window_end > watermark
GROUP BY window_start
