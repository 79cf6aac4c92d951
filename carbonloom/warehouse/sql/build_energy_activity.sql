SELECT * EXCLUDE (line_no) FROM $energy_activity_lines
