SELECT iso_code, ano, max(pib) AS pib, max(populacao) AS populacao
FROM stg_indicadores
WHERE iso_code IS NOT NULL AND ano IS NOT NULL
GROUP BY 1, 2
