WITH totals AS $yearly_totals
SELECT iso_code, ano, total_emissao, total_emissao - previous AS change,
       if(previous > 0, 100 * change / previous, NULL) AS change_pct, mean_5y, years_5y
FROM (
    SELECT this.*, max(other.total_emissao) FILTER (other.ano = this.ano - 1) AS previous,
           avg(other.total_emissao) AS mean_5y, count(*)::INT AS years_5y
    FROM totals this JOIN totals other USING (iso_code)
    WHERE this.ano - other.ano BETWEEN 0 AND 4
    GROUP BY 1, 2, 3
)
