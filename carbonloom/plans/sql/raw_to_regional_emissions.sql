WITH stg_regiao AS $build_regions, stg_paises AS $build_countries,
stg_emissao_poluentes AS $source_emission_lines
SELECT * FROM $regional_emissions ORDER BY total_emissao DESC, regiao
