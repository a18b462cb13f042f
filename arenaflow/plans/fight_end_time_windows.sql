-- Each timed fight with its 30 s end-time window.
SELECT fightUUID, endTimestamp, source_file,
       to_timestamp(floor(endTimestamp / 30000.0) * 30) AS window_start,
       to_timestamp(floor(endTimestamp / 30000.0) * 30 + 30) AS window_end
FROM fights WHERE endTimestamp IS NOT NULL
