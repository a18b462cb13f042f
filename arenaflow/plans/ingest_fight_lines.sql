-- Good landed fight lines, typed: one JSON object with correctly typed known fields.
-- (JSON integers report as BIGINT, or UBIGINT when non-negative.)
WITH t AS (
  SELECT source_file, line_no, arrived_at,
         trim(value, chr(32) || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS s
  FROM fight_lines
),
p AS (
  SELECT *,
         json_type(s, '$.fightUUID') AS t_uuid,
         json_type(s, '$.endTimestamp') AS t_end,
         json_type(s, '$.player1Id') AS t_p1, json_type(s, '$.player2Id') AS t_p2,
         json_type(s, '$.player1CharacterId') AS t_c1, json_type(s, '$.player2CharacterId') AS t_c2,
         json_type(s, '$.player1SkillRate') AS t_r1, json_type(s, '$.player2SkillRate') AS t_r2,
         json_type(s, '$.player1CharacterName') AS t_n1, json_type(s, '$.player2CharacterName') AS t_n2
  FROM t WHERE s <> '' AND json_valid(s) AND json_type(s) = 'OBJECT'
),
good AS (
  SELECT * FROM p
  WHERE t_uuid = 'VARCHAR' AND t_end IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(s, '$.endTimestamp') AS BIGINT) IS NOT NULL
    AND (t_p1 IS NULL OR t_p1 = 'NULL' OR (t_p1 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(s, '$.player1Id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
    AND (t_p2 IS NULL OR t_p2 = 'NULL' OR (t_p2 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(s, '$.player2Id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
    AND (t_c1 IS NULL OR t_c1 = 'NULL' OR (t_c1 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(s, '$.player1CharacterId') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
    AND (t_c2 IS NULL OR t_c2 = 'NULL' OR (t_c2 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(s, '$.player2CharacterId') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
    AND (t_r1 IS NULL OR t_r1 IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
    AND (t_r2 IS NULL OR t_r2 IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
    AND (t_n1 IS NULL OR t_n1 IN ('NULL', 'VARCHAR'))
    AND (t_n2 IS NULL OR t_n2 IN ('NULL', 'VARCHAR'))
)
SELECT json_extract_string(s, '$.fightUUID') AS fightUUID,
       CAST(coalesce(CAST(json_extract(s, '$.player1Id') AS BIGINT), 0) AS INTEGER) AS player1Id,
       CAST(coalesce(CAST(json_extract(s, '$.player2Id') AS BIGINT), 0) AS INTEGER) AS player2Id,
       CAST(coalesce(CAST(json_extract(s, '$.player1CharacterId') AS BIGINT), 0) AS INTEGER) AS player1CharacterId,
       CAST(coalesce(CAST(json_extract(s, '$.player2CharacterId') AS BIGINT), 0) AS INTEGER) AS player2CharacterId,
       json_extract_string(s, '$.player1CharacterName') AS player1CharacterName,
       json_extract_string(s, '$.player2CharacterName') AS player2CharacterName,
       coalesce(CAST(json_extract(s, '$.player1SkillRate') AS DOUBLE), 0) AS player1SkillRate,
       coalesce(CAST(json_extract(s, '$.player2SkillRate') AS DOUBLE), 0) AS player2SkillRate,
       CAST(json_extract(s, '$.endTimestamp') AS BIGINT) AS endTimestamp,
       source_file, line_no, arrived_at
FROM good
