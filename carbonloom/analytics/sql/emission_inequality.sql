-- The Gini coefficient as one minus twice the area under the Lorenz curve.
WITH lorenz AS (
    SELECT ano, populacao / sum(populacao) OVER world AS width,
           total_emissao / nullif(sum(total_emissao) OVER world, 0) AS height,
           sum(populacao) OVER so_far / sum(populacao) OVER world AS x,
           sum(total_emissao) OVER so_far / nullif(sum(total_emissao) OVER world, 0) AS y
    FROM $yearly_totals JOIN $yearly_indicators USING (iso_code, ano)
    WHERE populacao > 0 AND total_emissao >= 0
    WINDOW world AS (PARTITION BY ano),
           so_far AS (PARTITION BY ano ORDER BY total_emissao / populacao, iso_code)
)
SELECT ano, count(*) AS countries, 1 - sum(width * (2 * y - height)) AS gini,
       arg_min(y - height * (x - 0.5) / width, x) FILTER (x >= 0.5) AS lowest_half_share,
       1 - arg_min(y - height * (x - 0.9) / width, x) FILTER (x >= 0.9) AS highest_tenth_share
FROM lorenz
GROUP BY ano
