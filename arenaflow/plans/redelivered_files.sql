-- Files that hold the same lines as an earlier one, with the first of them.
WITH lines AS (SELECT source_file, line_no, value, min(arrived_at) AS arrived_at FROM fight_lines GROUP BY ALL),
     files AS (SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS n_lines,
                      list({'n': line_no, 'v': value} ORDER BY line_no, value) AS content
               FROM lines GROUP BY source_file),
     firsts AS (SELECT content, min({'a': arrived_at, 'f': source_file}) AS original FROM files GROUP BY content)
SELECT source_file, arrived_at, original.f AS original_file, original.a AS original_arrived_at, n_lines
FROM files JOIN firsts USING (content) WHERE source_file <> original.f
