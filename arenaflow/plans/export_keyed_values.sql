-- The value of every map entry; keys dropped.
SELECT value FROM keyed_lines
