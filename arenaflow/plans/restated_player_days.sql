-- Daily player totals with rows that arrived at or after the midnight ending the day.
WITH timed AS (SELECT CAST(floor(endTimestamp / 86400000.0) AS BIGINT) AS d, CAST(coalesce(player1Id, 0) AS INTEGER) AS player1Id,
                      (coalesce(player1SkillRate, 0) + coalesce(player2SkillRate, 0)) / 2 AS score, epoch_us(arrived_at) AS arrived
               FROM fights WHERE endTimestamp IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, player1Id,
       count(*) FILTER (arrived < (d + 1) * 86400000000) AS n_reported,
       coalesce(sum(score) FILTER (arrived < (d + 1) * 86400000000), 0) AS total_reported,
       count(*) AS n_fights, sum(score) AS total
FROM timed GROUP BY d, player1Id HAVING max(arrived) >= (d + 1) * 86400000000
