-- The three staged fact tables in one layout; a key column that a table lacks is null.
SELECT 'stg_emissao_poluentes' AS table_name, iso_code, gas_id, fonte_poluente_id AS fonte_id, ano,
       (emissao, emissao_cumulativa)::VARCHAR AS figures,
       iso_code IS NOT NULL AND gas_id + fonte_poluente_id + ano IS NOT NULL AS has_key,
       gas_id BETWEEN 1 AND 3 AND fonte_poluente_id BETWEEN 1 AND 7 AS has_listed_codes
FROM stg_emissao_poluentes
UNION ALL
SELECT 'stg_atividades_energia', iso_code, NULL, fonte_energia_id, ano,
       (producao, geracao, consumo)::VARCHAR,
       iso_code IS NOT NULL AND fonte_energia_id + ano IS NOT NULL, fonte_energia_id BETWEEN 1 AND 9
FROM stg_atividades_energia
UNION ALL
SELECT 'stg_indicadores', iso_code, NULL, NULL, ano, (pib, populacao)::VARCHAR,
       iso_code IS NOT NULL AND ano IS NOT NULL, true
FROM stg_indicadores
