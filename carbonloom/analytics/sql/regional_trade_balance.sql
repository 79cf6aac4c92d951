SELECT coalesce(region_code[:4], 'WLD') AS regiao_code, ano,
       count(*) FILTER (comercio_co2 > 0) AS importers,
       count(*) FILTER (comercio_co2 < 0) AS exporters,
       sum(greatest(comercio_co2, 0)) AS imported_co2,
       sum(abs(least(comercio_co2, 0))) AS exported_co2,
       sum(coalesce(consumo_co2, 0)) AS consumo_co2
FROM (
    SELECT * FROM $trade_emission_lines
    WHERE comercio_co2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso_code, ano ORDER BY line_no) = 1
) LEFT JOIN $first_lookup_lines ON country_code = iso_code
GROUP BY 1, 2
