SELECT nome AS pais, sum(emissao) AS total_emissao
FROM stg_emissao_poluentes JOIN stg_paises USING (iso_code)
WHERE ano = 2020
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST, 1
