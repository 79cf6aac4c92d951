SELECT _id, nome, regiao_code, regiao_nome,
       max(element_no) FILTER (list_name = 'emissoes') AS n_emissoes,
       max(element_no) FILTER (list_name = 'energia') AS n_energia,
       max(element_no) FILTER (list_name = 'pib') AS n_pib,
       coalesce(sum(valor) FILTER (list_name = 'emissoes'), 0) AS total_emissao,
       coalesce(sum(valor) FILTER (list_name = 'energia'), 0) AS total_consumo
FROM $build_documents
GROUP BY 1, 2, 3, 4
