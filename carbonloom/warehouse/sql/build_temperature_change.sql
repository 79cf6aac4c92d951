SELECT iso_code, gas_id, year AS ano, arg_min(warming, line_no) AS mudanca_temp
FROM (
    SELECT line_no, iso_code, year, unnest(range(1, 4)) AS gas_id,
           unnest([temperature_change_from_co2, temperature_change_from_ch4,
                   temperature_change_from_n2o]) AS warming
    FROM raw_co2
    WHERE iso_code IS NOT NULL AND year IS NOT NULL
)
WHERE isfinite(warming)
GROUP BY 1, 2, 3
