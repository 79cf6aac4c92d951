SELECT regiao, ano, fonte_energia, sum(producao) AS total_producao, sum(consumo) AS total_consumo,
       if(total_consumo > 0, total_producao / total_consumo, NULL) AS sufficiency,
       count(DISTINCT iso_code) AS countries,
       count(DISTINCT iso_code) FILTER (has_surplus) AS surplus_countries
FROM (
    SELECT *, sum(producao) OVER own > sum(consumo) OVER own AS has_surplus
    FROM $named_energy
    WHERE fonte_energia_id IN (2, 3, 6) AND ano + producao + consumo IS NOT NULL
    WINDOW own AS (PARTITION BY iso_code, ano, fonte_energia_id)
) JOIN $country_regions USING (iso_code)
GROUP BY 1, 2, 3
