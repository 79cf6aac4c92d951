SELECT table_name, iso_code, gas_id, fonte_id, ano, count(*) AS row_count,
       count(DISTINCT figures) AS distinct_rows
FROM $staged_facts
WHERE has_key
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) > 1
