SELECT * FROM $built_facts SEMI JOIN $loaded_countries USING (iso_code) WHERE place = 1
