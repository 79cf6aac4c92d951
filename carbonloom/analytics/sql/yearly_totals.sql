SELECT iso_code, ano, sum(emissao) AS total_emissao
FROM stg_emissao_poluentes
WHERE iso_code IS NOT NULL AND ano IS NOT NULL AND emissao IS NOT NULL
GROUP BY 1, 2
