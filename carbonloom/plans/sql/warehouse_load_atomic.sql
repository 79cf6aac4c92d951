WITH regions AS (
    SELECT regiao_code, length(regiao_code) <= 4 AND length(nome) <= 50 AS valid FROM stg_regiao
), countries AS (
    SELECT iso_code, length(iso_code) <= 4 AND length(nome) <= 50
           AND regiao_code IN (SELECT regiao_code FROM regions WHERE valid) AS valid
    FROM stg_paises
), judged AS (
    SELECT 'stg_regiao' AS table_name, valid FROM regions
    UNION ALL
    SELECT 'stg_paises', valid FROM countries
    UNION ALL
    SELECT table_name, has_key AND has_listed_codes
           AND count(*) OVER (PARTITION BY table_name, iso_code, gas_id, fonte_id, ano) = 1
           AND iso_code IN (SELECT iso_code FROM countries WHERE valid)
    FROM $staged_facts
), counts AS (
    SELECT table_name, count(valid) AS total, count(*) FILTER (valid) AS good,
           NOT EXISTS (SELECT 1 FROM judged WHERE NOT valid) AS clean
    FROM unnest(['stg_regiao', 'stg_paises', 'stg_emissao_poluentes', 'stg_atividades_energia',
                 'stg_indicadores']) staged (table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY 1
)
SELECT 1 AS attempt, table_name, good AS offered_rows, 0::BIGINT AS invalid_rows, true AS accepted,
       good AS stored_rows
FROM counts
UNION ALL
SELECT 2, table_name, total, total - good, clean, good FROM counts
