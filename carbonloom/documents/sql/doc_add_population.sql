SELECT _id, n::INT AS element_no, e.ano AS ano, e.pib AS pib,
       (SELECT max(populacao) FROM stg_indicadores i
        WHERE i.iso_code = _id AND i.ano = e.ano) AS populacao
FROM (SELECT _id, unnest(pib) AS e, generate_subscripts(pib, 1) AS n FROM country_docs)
