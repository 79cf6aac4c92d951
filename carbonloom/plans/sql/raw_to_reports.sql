-- The loaded tables take the names of the staged ones, which the five reports read.
WITH stg_regiao AS $build_regions, stg_paises AS $loaded_countries, loaded AS $loaded_facts,
stg_emissao_poluentes AS (
    SELECT iso_code, source_id AS fonte_poluente_id, ano, measure AS emissao
    FROM loaded WHERE table_name = 'emissao_poluentes'
), stg_atividades_energia AS (
    SELECT iso_code, source_id AS fonte_energia_id, ano, measure AS consumo
    FROM loaded WHERE table_name = 'atividades_energia'
)
SELECT 'emission_trend' AS report, row_number() OVER (ORDER BY ano, fonte_poluente) AS row_no,
       fonte_poluente AS label, ano, total_emissao AS value_1, NULL::DOUBLE AS value_2,
       NULL::DOUBLE AS value_3
FROM $emission_trend
UNION ALL
SELECT 'country_ranking', row_number() OVER (ORDER BY total_emissao DESC, pais),
       nullif(pais, ''), NULL, total_emissao, NULL, NULL
FROM $country_ranking
UNION ALL
SELECT 'energy_mix', row_number() OVER (ORDER BY consumo_renovavel DESC, pais),
       nullif(pais, ''), NULL, consumo_renovavel, consumo_nao_renovavel, NULL
FROM $energy_mix
UNION ALL
SELECT 'regional_emissions', row_number() OVER (ORDER BY total_emissao DESC, regiao),
       nullif(regiao, ''), NULL, total_emissao, NULL, NULL
FROM $regional_emissions
UNION ALL
SELECT 'emission_reduction', row_number() OVER (ORDER BY reducao_emissao, pais, emissao_2010),
       nullif(pais, ''), NULL, emissao_2010, emissao_2020, reducao_emissao
FROM $emission_reduction
