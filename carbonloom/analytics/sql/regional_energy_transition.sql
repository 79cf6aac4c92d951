SELECT regiao, ano, count(DISTINCT iso_code) AS countries,
       coalesce(sum(consumo) FILTER (renewable), 0) AS consumo_renovavel,
       coalesce(sum(consumo) FILTER (NOT renewable), 0) AS consumo_nao_renovavel,
       if(sum(consumo) > 0, consumo_renovavel / sum(consumo), NULL) AS consumo_share,
       if(sum(geracao) > 0, coalesce(sum(geracao) FILTER (renewable), 0) / sum(geracao), NULL)
           AS geracao_share
FROM (SELECT *, fonte_energia_id IN (1, 4, 7, 8) AS renewable FROM stg_atividades_energia)
JOIN $country_regions USING (iso_code)
WHERE ano IS NOT NULL AND (renewable OR fonte_energia_id IN (2, 3, 6))
GROUP BY 1, 2
