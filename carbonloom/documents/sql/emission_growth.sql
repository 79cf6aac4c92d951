SELECT _id, pais,
       sum(emissao) FILTER (ano = 2015) AS emissao_2015,
       sum(emissao) FILTER (ano = 2020) AS emissao_2020,
       100 * (emissao_2020 - emissao_2015) / emissao_2015 AS growth_pct
FROM $emission_elements
GROUP BY 1, 2
HAVING emissao_2015 > 0 AND emissao_2020 > emissao_2015
ORDER BY growth_pct DESC, _id
LIMIT 5
