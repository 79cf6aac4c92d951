SELECT regiao, ano,
       row_number() OVER (region ORDER BY total_emissao DESC, iso_code)::INT AS place,
       iso_code, pais, total_emissao,
       if(sum(total_emissao) OVER region > 0, total_emissao / sum(total_emissao) OVER region, NULL)
           AS share
FROM $yearly_totals JOIN $country_regions USING (iso_code)
WINDOW region AS (PARTITION BY regiao, ano)
QUALIFY place <= 5
