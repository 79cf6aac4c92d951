SELECT * EXCLUDE (line_no) FROM $ghg_total_lines
