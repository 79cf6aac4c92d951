SELECT _id, pais, total_emissao, gdp AS pib,
       if(gdp > 0, total_emissao * 1000000 / gdp, NULL) AS emissao_per_million_pib
FROM (
    SELECT _id, pais, sum(coalesce(emissao, 0)) AS total_emissao
    FROM $emission_elements
    WHERE ano = 2020
    GROUP BY 1, 2
) JOIN (
    SELECT _id, list_filter(pib, lambda e: e.ano = 2020)[1].pib AS gdp FROM country_docs
) USING (_id)
ORDER BY total_emissao DESC, _id
LIMIT 5
