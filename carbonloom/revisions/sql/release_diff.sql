SELECT iso_code, fonte_poluente_id, ano,
       CASE WHEN old_emissao IS NULL THEN 'added' WHEN new_emissao IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_emissao, new_emissao
FROM (
    SELECT iso_code, fonte_poluente_id, ano, max(emissao) AS old_emissao
    FROM $named_emissions
    WHERE gas_id = 1 AND iso_code IS NOT NULL AND ano IS NOT NULL AND emissao IS NOT NULL
    GROUP BY 1, 2, 3
) FULL JOIN (
    SELECT iso_code, fonte_poluente_id, ano, max(emissao) AS new_emissao
    FROM $source_emission_lines
    GROUP BY 1, 2, 3
) USING (iso_code, fonte_poluente_id, ano)
WHERE old_emissao IS DISTINCT FROM new_emissao
