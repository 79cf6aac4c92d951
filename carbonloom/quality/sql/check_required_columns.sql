WITH counts (table_name, total_rows, column_name, filled_rows) AS (
    SELECT 'stg_regiao', count(*), unnest(['regiao_code', 'nome']),
           unnest([count(regiao_code), count(nome)])
    FROM stg_regiao
    UNION ALL
    SELECT 'stg_paises', count(*), unnest(['iso_code', 'regiao_code', 'nome']),
           unnest([count(iso_code), count(regiao_code), count(nome)])
    FROM stg_paises
    UNION ALL
    SELECT 'stg_emissao_poluentes', count(*),
           unnest(['iso_code', 'gas_id', 'fonte_poluente_id', 'ano']),
           unnest([count(iso_code), count(gas_id), count(fonte_poluente_id), count(ano)])
    FROM stg_emissao_poluentes
    UNION ALL
    SELECT 'stg_atividades_energia', count(*), unnest(['iso_code', 'fonte_energia_id', 'ano']),
           unnest([count(iso_code), count(fonte_energia_id), count(ano)])
    FROM stg_atividades_energia
    UNION ALL
    SELECT 'stg_indicadores', count(*), unnest(['iso_code', 'ano']),
           unnest([count(iso_code), count(ano)])
    FROM stg_indicadores
)
SELECT table_name, column_name, total_rows, total_rows - filled_rows AS null_rows,
       total_rows = filled_rows AS passed
FROM counts
