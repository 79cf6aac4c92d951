SELECT sum(coalesce(emissao, 0)) AS total_emissao, ano, fonte_poluente
FROM $emission_elements
WHERE _id = 'BRA' AND ano BETWEEN 2000 AND 2020
GROUP BY 2, 3
ORDER BY 2, 3 NULLS FIRST
