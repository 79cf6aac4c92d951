WITH listed AS (
    SELECT region_code[:4] AS regiao_code, arg_min(region_name[:50], line_no) AS nome
    FROM raw_regions
    WHERE region_code IS NOT NULL AND region_name IS NOT NULL
    GROUP BY 1
)
SELECT * FROM listed
UNION ALL
SELECT 'WLD', 'World' WHERE 'WLD' NOT IN (SELECT regiao_code FROM listed)
