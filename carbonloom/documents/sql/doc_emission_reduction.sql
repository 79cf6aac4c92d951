SELECT sum(coalesce(emissao, 0)) FILTER (ano = 2010) AS emissao_2010,
       sum(coalesce(emissao, 0)) FILTER (ano = 2020) AS emissao_2020,
       pais, emissao_2020 - emissao_2010 AS reducao_emissao
FROM $emission_elements
GROUP BY pais
HAVING reducao_emissao < 0
ORDER BY 4, 3 NULLS FIRST
LIMIT 5
