WITH last_columns (report, figures) AS (
    SELECT 'emission_trend', list(total_emissao) FROM $emission_trend
    UNION ALL SELECT 'country_ranking', list(total_emissao) FROM $country_ranking
    UNION ALL SELECT 'energy_mix', list(consumo_nao_renovavel) FROM $energy_mix
    UNION ALL SELECT 'regional_emissions', list(total_emissao) FROM $regional_emissions
    UNION ALL SELECT 'emission_reduction', list(reducao_emissao) FROM $emission_reduction
)
SELECT report, 'ok' AS status, coalesce(len(figures), 0) AS row_count,
       coalesce(list_sum(figures), 0) AS last_column_total, NULL::VARCHAR AS error
FROM last_columns
UNION ALL
SELECT 'broken', 'failed', NULL, NULL, 'TABLE_OR_VIEW_NOT_FOUND: `table_that_does_not_exist`'
