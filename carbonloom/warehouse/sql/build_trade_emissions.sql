SELECT * EXCLUDE (line_no) FROM $trade_emission_lines
