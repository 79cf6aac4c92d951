SELECT country_code, region_code
FROM raw_regions
QUALIFY line_no = min(line_no) OVER (PARTITION BY country_code)
