SELECT _id, pais, sum(renewable) AS consumo_renovavel, sum(fossil) AS consumo_nao_renovavel,
       sum(renewable) / sum(renewable + fossil) AS share
FROM $energy_elements
WHERE ano = 2020
GROUP BY 1, 2
HAVING sum(renewable + fossil) > 0
ORDER BY 5 DESC, _id
LIMIT 10
