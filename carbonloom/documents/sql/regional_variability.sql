SELECT regiao, count(*) AS n_years, avg(total) AS mean_emissao, stddev_samp(total) AS stddev_emissao
FROM (
    SELECT regiao, sum(coalesce(emissao, 0)) AS total
    FROM $emission_elements
    WHERE ano BETWEEN 2010 AND 2020
    GROUP BY regiao, ano
)
GROUP BY 1
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST
