SELECT wanted AS _id, d._id IS NOT NULL AS found, nome, regiao.nome AS regiao_nome,
       if(found, coalesce(len(emissoes), 0), NULL)::INT AS n_emissoes,
       if(found, coalesce(len(energia), 0), NULL)::INT AS n_energia,
       if(found, coalesce(len(pib), 0), NULL)::INT AS n_pib,
       (SELECT count(*) FROM country_docs) AS total_documents
FROM (VALUES ('BRA'), ('USA'), ('ZZZ')) requested (wanted)
LEFT JOIN country_docs d ON d._id = wanted
