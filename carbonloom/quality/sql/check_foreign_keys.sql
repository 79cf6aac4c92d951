WITH orphans (table_name, column_name, missing_value) AS (
    SELECT 'stg_paises', 'regiao_code', regiao_code
    FROM stg_paises ANTI JOIN stg_regiao USING (regiao_code)
    UNION ALL
    SELECT table_name, 'iso_code', iso_code FROM $staged_facts ANTI JOIN stg_paises USING (iso_code)
    UNION ALL
    SELECT 'stg_emissao_poluentes', 'gas_id', gas_id::VARCHAR
    FROM stg_emissao_poluentes WHERE gas_id NOT BETWEEN 1 AND 3
    UNION ALL
    SELECT 'stg_emissao_poluentes', 'fonte_poluente_id', fonte_poluente_id::VARCHAR
    FROM stg_emissao_poluentes WHERE fonte_poluente_id NOT BETWEEN 1 AND 7
    UNION ALL
    SELECT 'stg_atividades_energia', 'fonte_energia_id', fonte_energia_id::VARCHAR
    FROM stg_atividades_energia WHERE fonte_energia_id NOT BETWEEN 1 AND 9
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY 1, 2, 3
