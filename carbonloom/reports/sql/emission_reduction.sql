SELECT any_value(nome) AS pais,
       sum(emissao) FILTER (ano = 2010) AS emissao_2010,
       sum(emissao) FILTER (ano = 2020) AS emissao_2020,
       emissao_2020 - emissao_2010 AS reducao_emissao
FROM stg_emissao_poluentes JOIN stg_paises USING (iso_code)
GROUP BY iso_code
HAVING reducao_emissao < 0
ORDER BY 4, 1, 2
