SELECT iso_code, ano, sum(emissao) AS reported_total,
       sum(if(fonte_poluente_id < 7, emissao, 0)) AS fossil_total,
       sum(emissao) FILTER (fonte_poluente_id = 7) - fossil_total AS land_use_net,
       coalesce(sum(emissao) FILTER (fonte_poluente_id = 7), fossil_total) AS corrected_total
FROM $named_emissions
WHERE gas_id = 1 AND iso_code IS NOT NULL AND ano IS NOT NULL AND emissao IS NOT NULL
GROUP BY 1, 2
