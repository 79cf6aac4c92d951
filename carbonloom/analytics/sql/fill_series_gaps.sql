WITH known AS (
    SELECT iso_code, ano, pib FROM $yearly_indicators WHERE pib IS NOT NULL
), calendar AS (
    SELECT iso_code, unnest(generate_series(min(ano), max(ano)))::INT AS ano FROM known GROUP BY 1
)
SELECT c.iso_code, c.ano,
       if(a.ano = b.ano, a.pib, a.pib + (b.pib - a.pib) * (c.ano - a.ano) / (b.ano - a.ano)) AS pib,
       a.ano != b.ano AS filled, greatest(b.ano - a.ano - 1, 0) AS gap_years
FROM calendar c
ASOF JOIN known a ON c.iso_code = a.iso_code AND c.ano >= a.ano
ASOF JOIN known b ON c.iso_code = b.iso_code AND c.ano <= b.ano
