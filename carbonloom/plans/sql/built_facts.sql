-- The rows of the six built fact tables, each with its place among the rows of its key.
WITH facts (table_name, iso_code, source_id, ano, measure, file_no, line_no) AS (
    SELECT 'indicadores_economicos', iso_code, 0, ano, gdp, file_no, line_no
    FROM $wide_lines
    WHERE ano IS NOT NULL AND gdp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso_code, ano, gdp ORDER BY file_no, line_no) = 1
    UNION ALL
    SELECT 'demografia', iso_code, 0, ano, populacao, 1, 1 FROM $build_demography
    UNION ALL
    SELECT 'emissao_total_ghg', iso_code, 0, ano, total_ghg, 1, line_no FROM $ghg_total_lines
    UNION ALL
    SELECT 'emissao_comercio', iso_code, 0, ano, consumo_co2, 1, line_no FROM $trade_emission_lines
    UNION ALL
    SELECT 'emissao_poluentes', iso_code, fonte_poluente_id, ano, emissao, 1, line_no
    FROM $source_emission_lines
    UNION ALL
    SELECT 'atividades_energia', iso_code, fonte_energia_id, ano, consumo, 2, line_no
    FROM $energy_activity_lines
)
SELECT *, count(*) OVER same_key AS copies,
       row_number() OVER (same_key ORDER BY file_no, line_no) AS place
FROM facts
WINDOW same_key AS (PARTITION BY table_name, iso_code, source_id, ano)
