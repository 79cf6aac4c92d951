WITH RECURSIVE names AS (
    SELECT iso_code, nullif(lower(trim(country, ' ')), '') AS name FROM $wide_lines
    UNION
    SELECT country_code, nullif(lower(trim(country_name, ' ')), '')
    FROM raw_regions WHERE country_code IS NOT NULL
), links AS (
    SELECT DISTINCT a.iso_code AS here, b.iso_code AS there FROM names a JOIN names b USING (name)
), reached (iso_code, other) AS (
    SELECT DISTINCT iso_code, iso_code FROM names
    UNION
    SELECT iso_code, there FROM reached JOIN links ON other = here
)
SELECT iso_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY 1
