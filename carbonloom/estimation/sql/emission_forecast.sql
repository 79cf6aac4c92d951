SELECT iso_code, count(*)::INT AS n_years,
       if(count(DISTINCT total_emissao) > 1, regr_slope(total_emissao, ano), 0) AS slope,
       avg(total_emissao) + slope * (2030 - avg(ano)) AS forecast_2030,
       if(count(DISTINCT total_emissao) > 1, corr(total_emissao, ano) ** 2, NULL) AS r_squared
FROM $yearly_totals
WHERE ano BETWEEN 2000 AND 2020
GROUP BY 1
HAVING n_years >= 5
