-- Every text line, exactly as stored (the shard layout does not change the bag).
SELECT value FROM text_lines
