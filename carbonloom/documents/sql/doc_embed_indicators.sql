WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY iso_code ORDER BY ano, pib NULLS LAST, populacao NULLS LAST) AS place,
        concat_ws(',', 'ano', if(pib IS NULL, NULL, 'pib'),
                  if(populacao IS NULL, NULL, 'populacao')) AS saved_fields
    FROM stg_indicadores
    WHERE ano IS NOT NULL
)
SELECT iso_code AS _id, coalesce(place, 0)::INT AS element_no, ano, pib, populacao, saved_fields
FROM stg_paises LEFT JOIN numbered USING (iso_code)
