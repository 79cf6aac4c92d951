WITH elements (iso_code, list_name, ano, fonte, valor) AS (
    SELECT iso_code, 'emissoes', ano, fonte_poluente, emissao FROM $named_emissions
    UNION ALL SELECT iso_code, 'energia', ano, fonte_energia, consumo FROM $named_energy
    UNION ALL SELECT iso_code, 'pib', ano, NULL, pib FROM stg_indicadores
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY iso_code, list_name ORDER BY ano, fonte, valor NULLS LAST) AS place
    FROM elements
    WHERE ano IS NOT NULL
), lists AS (
    SELECT iso_code, p.nome, regiao_code, coalesce(r.nome, 'World') AS regiao_nome,
           unnest(['emissoes', 'energia', 'pib']) AS list_name
    FROM stg_paises p LEFT JOIN stg_regiao r USING (regiao_code)
)
SELECT iso_code AS _id, nome, regiao_code, regiao_nome, list_name,
       coalesce(place, 0)::INT AS element_no, ano, fonte, valor
FROM lists LEFT JOIN numbered USING (iso_code, list_name)
