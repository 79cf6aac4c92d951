SELECT file_name, 0::BIGINT AS row_no, label, NULL::INT AS ano, NULL::DOUBLE AS value_1,
       NULL::DOUBLE AS value_2, NULL::DOUBLE AS value_3
FROM (VALUES
    ('query1.csv', 'ano,fonte_poluente,total_emissao'),
    ('query2.csv', 'pais,total_emissao'),
    ('query3.csv', 'pais,consumo_renovavel,consumo_nao_renovavel'),
    ('query4.csv', 'regiao,total_emissao'),
    ('query5.csv', 'pais,emissao_2010,emissao_2020,reducao_emissao'),
    ('query1.txt', 'total_emissao,ano,fonte_poluente'),
    ('query2.txt', 'total_emissao,pais'),
    ('query3.txt', 'consumo_renovavel,consumo_nao_renovavel,pais'),
    ('query4.txt', 'total_emissao,regiao'),
    ('query5.txt', 'emissao_2010,emissao_2020,pais,reducao_emissao')
) headers (file_name, label)
UNION ALL
SELECT 'query1.csv', row_number() OVER (ORDER BY ano, fonte_poluente),
       fonte_poluente, ano, total_emissao, NULL, NULL
FROM $emission_trend
UNION ALL
SELECT 'query2.csv', row_number() OVER (ORDER BY total_emissao DESC NULLS FIRST, pais),
       nullif(pais, ''), NULL, total_emissao, NULL, NULL
FROM $country_ranking
UNION ALL
SELECT 'query3.csv', row_number() OVER (ORDER BY consumo_renovavel DESC NULLS FIRST, pais),
       nullif(pais, ''), NULL, consumo_renovavel, consumo_nao_renovavel, NULL
FROM $energy_mix
UNION ALL
SELECT 'query4.csv', row_number() OVER (ORDER BY total_emissao DESC NULLS FIRST, regiao),
       nullif(regiao, ''), NULL, total_emissao, NULL, NULL
FROM $regional_emissions
UNION ALL
SELECT 'query5.csv', row_number() OVER (ORDER BY reducao_emissao, pais, emissao_2010),
       nullif(pais, ''), NULL, emissao_2010, emissao_2020, reducao_emissao
FROM $emission_reduction
UNION ALL
SELECT 'query' || list_position(['doc_emission_trend', 'doc_top_emitters', 'doc_energy_mix',
                                 'doc_regional_emissions', 'doc_emission_reduction'], report)
           || '.txt',
       * EXCLUDE (report)
FROM $document_report_export
