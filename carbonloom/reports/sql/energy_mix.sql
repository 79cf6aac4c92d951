SELECT nome AS pais,
       sum(if(fonte_energia_id IN (1, 4, 7, 8), consumo, 0)) AS consumo_renovavel,
       sum(if(fonte_energia_id IN (2, 3, 6), consumo, 0)) AS consumo_nao_renovavel
FROM $named_energy JOIN stg_paises USING (iso_code)
WHERE ano = 2020
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST, 1
