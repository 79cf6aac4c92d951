SELECT 'doc_emission_trend' AS report,
       row_number() OVER (ORDER BY ano, fonte_poluente NULLS FIRST) AS row_no,
       nullif(fonte_poluente, '') AS label, ano, total_emissao AS value_1, NULL::DOUBLE AS value_2,
       NULL::DOUBLE AS value_3
FROM $doc_emission_trend
UNION ALL
SELECT 'doc_top_emitters', row_number() OVER (ORDER BY total_emissao DESC, pais NULLS FIRST),
       nullif(pais, ''), NULL, total_emissao, NULL, NULL
FROM $doc_top_emitters
UNION ALL
SELECT 'doc_energy_mix', row_number() OVER (ORDER BY consumo_renovavel DESC, pais NULLS FIRST),
       nullif(pais, ''), NULL, consumo_renovavel, consumo_nao_renovavel, NULL
FROM $doc_energy_mix
UNION ALL
SELECT 'doc_regional_emissions',
       row_number() OVER (ORDER BY total_emissao DESC, regiao NULLS FIRST),
       nullif(regiao, ''), NULL, total_emissao, NULL, NULL
FROM $doc_regional_emissions
UNION ALL
SELECT 'doc_emission_reduction', row_number() OVER (ORDER BY reducao_emissao, pais NULLS FIRST),
       nullif(pais, ''), NULL, emissao_2010, emissao_2020, reducao_emissao
FROM $doc_emission_reduction
