WITH texts (table_name, column_name, bad_value, max_length) AS (
    SELECT 'stg_regiao', unnest(['regiao_code', 'nome']), unnest([regiao_code, nome]),
           unnest([4, 50])
    FROM stg_regiao
    UNION ALL
    SELECT 'stg_paises', unnest(['iso_code', 'regiao_code', 'nome']),
           unnest([iso_code, regiao_code, nome]), unnest([4, 4, 50])
    FROM stg_paises
    UNION ALL
    SELECT table_name, 'iso_code', iso_code, if(table_name = 'stg_emissao_poluentes', 50, 4)
    FROM $staged_facts
)
SELECT table_name, column_name, bad_value, 'too_long' AS problem, count(*) AS row_count
FROM texts WHERE length(bad_value) > max_length GROUP BY 1, 2, 3
UNION ALL
SELECT 'stg_indicadores', 'populacao', populacao::VARCHAR, 'out_of_range', count(*)
FROM stg_indicadores WHERE populacao NOT BETWEEN -2147483648 AND 2147483647 GROUP BY populacao
