SELECT iso_code, ano, nome AS pais, total_emissao, total_consumo, pib, populacao,
       if(populacao > 0, total_emissao * 1000000 / populacao, NULL) AS emissao_per_million_people,
       if(pib > 0, total_emissao * 1000000 / pib, NULL) AS emissao_per_million_pib,
       if(total_consumo > 0, total_emissao / total_consumo, NULL) AS emissao_per_consumo
FROM $yearly_totals
JOIN stg_paises USING (iso_code)
LEFT JOIN $yearly_indicators USING (iso_code, ano)
LEFT JOIN (
    SELECT iso_code, ano, sum(consumo) AS total_consumo FROM stg_atividades_energia GROUP BY 1, 2
) USING (iso_code, ano)
