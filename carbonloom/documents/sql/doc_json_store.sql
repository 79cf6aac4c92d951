WITH elements (_id, list_name, element_no, ano, fonte, valor) AS (
    SELECT _id, 'emissoes', n, e.ano, e.fonte_poluente, e.emissao
    FROM (SELECT _id, unnest(emissoes) AS e, generate_subscripts(emissoes, 1) AS n
          FROM country_docs)
    UNION ALL
    SELECT _id, 'energia', n, e.ano, e.fonte_energia, e.consumo
    FROM (SELECT _id, unnest(energia) AS e, generate_subscripts(energia, 1) AS n
          FROM country_docs)
    UNION ALL
    SELECT _id, 'pib', n, e.ano, NULL, e.pib
    FROM (SELECT _id, unnest(pib) AS e, generate_subscripts(pib, 1) AS n
          FROM country_docs)
)
SELECT _id, nome, regiao.nome AS regiao_nome, list_name, element_no::INT AS element_no,
       ano, fonte, valor,
       (ano IS NOT NULL)::INT + (fonte IS NOT NULL)::INT + (valor IS NOT NULL)::INT AS field_count
FROM elements JOIN country_docs USING (_id)
