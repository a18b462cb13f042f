-- Every text line, exactly as stored.
SELECT value FROM text_lines
