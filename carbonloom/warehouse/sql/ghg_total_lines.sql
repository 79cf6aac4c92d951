SELECT * FROM (
    SELECT line_no, iso_code, year AS ano, if(isnan(total_ghg), NULL, total_ghg) AS total_ghg,
           if(isnan(total_ghg_excluding_lucf), NULL, total_ghg_excluding_lucf)
               AS total_ghg_excluding_lucf
    FROM raw_co2
    WHERE iso_code IS NOT NULL AND year IS NOT NULL
)
WHERE coalesce(total_ghg, total_ghg_excluding_lucf) IS NOT NULL
