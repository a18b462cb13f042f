-- Per landed file: timed fights, those a zero-delay 10 s end-time stream drops, and the
-- largest gap (ms) between the watermark and a dropped fight's end time.
WITH r AS (
  SELECT *, (to_timestamp(0) + to_milliseconds(endTimestamp)) AS et,
         to_timestamp(floor(endTimestamp / 10000.0) * 10 + 10) AS window_end
  FROM fights WHERE endTimestamp IS NOT NULL
),
d AS (SELECT arrived_at, max(et) AS dmax FROM r GROUP BY arrived_at),
wm AS (SELECT arrived_at, max(dmax) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM d),
f AS (SELECT r.*, watermark, coalesce(window_end <= watermark, false) AS late FROM r JOIN wm USING (arrived_at))
SELECT source_file, arrived_at, count(*) AS n_timed, sum(CAST(late AS BIGINT)) AS n_late,
       max(CASE WHEN late THEN epoch_ms(watermark) - endTimestamp END) AS max_behind_ms
FROM f GROUP BY source_file, arrived_at
