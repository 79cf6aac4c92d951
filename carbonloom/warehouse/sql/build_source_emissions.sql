SELECT * EXCLUDE (line_no) FROM $source_emission_lines
