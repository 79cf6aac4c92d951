SELECT file_name, file_line, place,
       if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
FROM (
    SELECT file_name, file_line, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
        FROM energy_csv_lines
    )
)
