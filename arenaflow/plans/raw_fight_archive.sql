-- Every landed line in its 10 s arrival window, unparsed.
SELECT to_timestamp((epoch_us(arrived_at) // 10000000) * 10) AS window_start, value FROM fight_lines
