-- The site figures take the name of the staged emissions, which documents are built from.
WITH stg_emissao_poluentes AS (SELECT * FROM site_emissions), elements AS $build_documents
SELECT _id, element_no, ano, fonte AS fonte_poluente, valor AS emissao,
       max(element_no) FILTER (list_name = 'emissoes') OVER (PARTITION BY _id) AS n_emissoes,
       max(element_no) FILTER (list_name = 'energia') OVER (PARTITION BY _id) AS n_energia,
       max(element_no) FILTER (list_name = 'pib') OVER (PARTITION BY _id) AS n_pib
FROM elements
QUALIFY list_name = 'emissoes'
