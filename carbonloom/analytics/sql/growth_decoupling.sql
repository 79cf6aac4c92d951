WITH panel AS $emission_intensities
SELECT iso_code, a.pais, b.total_emissao / a.total_emissao AS emissao_ratio,
       b.pib / a.pib AS pib_ratio,
       CASE WHEN pib_ratio <= 1 THEN 'no_growth' WHEN emissao_ratio < 1 THEN 'absolute'
            WHEN emissao_ratio < pib_ratio THEN 'relative' ELSE 'coupled' END AS status
FROM panel a JOIN panel b USING (iso_code)
WHERE a.ano = 2010 AND b.ano = 2020 AND a.total_emissao > 0 AND a.pib > 0 AND b.pib IS NOT NULL
