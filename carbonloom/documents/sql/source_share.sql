SELECT fonte_poluente, total_emissao,
       100 * total_emissao / nullif(sum(total_emissao) OVER (), 0) AS share_pct
FROM $doc_emission_trend
WHERE ano = 2020
