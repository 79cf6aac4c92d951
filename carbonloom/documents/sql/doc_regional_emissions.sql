SELECT sum(coalesce(emissao, 0)) AS total_emissao, regiao
FROM $emission_elements
WHERE ano = 2020
GROUP BY 2
ORDER BY 1 DESC, 2 NULLS FIRST
