-- The thirteen tables, with the number of their rows that can never be bad.
SELECT * FROM (VALUES
    ('tipo_gases', 1), ('gases', 3), ('fontes_poluente', 7), ('fontes_energia', 9), ('paises', 0),
    ('emissao_poluentes', 0), ('atividades_energia', 0), ('indicadores_economicos', 0),
    ('demografia', 0), ('emissao_total_ghg', 0), ('emissao_comercio', 0), ('mudanca_temperatura', 0)
) listed (table_name, safe_rows)
UNION ALL
SELECT 'regiao', count(*) FROM $build_regions
