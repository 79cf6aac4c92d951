SELECT * FROM $build_countries SEMI JOIN $build_regions USING (regiao_code)
