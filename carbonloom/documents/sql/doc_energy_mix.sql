SELECT sum(renewable) AS consumo_renovavel, sum(fossil) AS consumo_nao_renovavel, pais
FROM $energy_elements
WHERE ano = 2020
GROUP BY 3
ORDER BY 1 DESC, 3 NULLS FIRST
LIMIT 10
