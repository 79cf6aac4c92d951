SELECT _id, nome AS pais, regiao.nome AS regiao, unnest(emissoes, recursive := true)
FROM country_docs
