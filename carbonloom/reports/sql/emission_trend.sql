SELECT ano, fonte_poluente, sum(emissao) AS total_emissao
FROM $named_emissions
WHERE iso_code = 'BRA' AND ano BETWEEN 2000 AND 2020
GROUP BY 1, 2
ORDER BY 1, 2
