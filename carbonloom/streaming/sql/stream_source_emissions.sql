SELECT * FROM $source_emission_lines
