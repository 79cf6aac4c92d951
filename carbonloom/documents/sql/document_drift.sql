WITH table_cells AS (
    SELECT iso_code, ano, fonte_poluente, sum(coalesce(emissao, 0)) AS t
    FROM $named_emissions SEMI JOIN stg_paises USING (iso_code)
    WHERE ano IS NOT NULL
    GROUP BY 1, 2, 3
), document_cells AS (
    SELECT _id AS iso_code, ano, fonte_poluente, sum(coalesce(emissao, 0)) AS d
    FROM $emission_elements
    WHERE ano IS NOT NULL AND fonte_poluente IS NOT NULL
    GROUP BY 1, 2, 3
), cells AS (
    SELECT * FROM table_cells FULL JOIN document_cells USING (iso_code, ano, fonte_poluente)
), codes AS (
    SELECT coalesce(p.iso_code, _id) AS iso_code,
           CASE WHEN _id IS NULL THEN 'tables_only' WHEN p.iso_code IS NULL THEN 'document_only'
                ELSE 'both' END AS presence
    FROM stg_paises p FULL JOIN country_docs ON p.iso_code = _id
)
SELECT iso_code, presence,
       count(t) FILTER (d IS NULL) AS cells_only_tables,
       count(d) FILTER (t IS NULL) AS cells_only_document,
       count(*) FILTER (abs(t - d) > 0.001) AS cells_different,
       count(*) FILTER (abs(t - d) <= 0.001) AS cells_equal
FROM codes LEFT JOIN cells USING (iso_code)
GROUP BY 1, 2
