-- Every field of a data line with the name that its header gives it, and the line's status.
WITH fields AS $energy_csv_fields, cells AS (
    SELECT d.file_name, d.file_line, h.text AS name,
           if(d.text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                         '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                         'nan', 'null'), NULL, d.text) AS text
    FROM (SELECT * FROM fields WHERE file_line != 1) d
    LEFT JOIN (SELECT * FROM fields WHERE file_line = 1) h USING (file_name, place)
), judged AS (
    SELECT *, CASE
        WHEN text IS NULL THEN false
        WHEN name = 'year'
            THEN NOT regexp_full_match(text, ' *[+-]?\d+ *') OR try_cast(text AS INT) IS NULL
        WHEN regexp_full_match(name, 'population|gdp|(coal|gas|oil)_production|'
                || '(biofuel|coal|gas|hydro|nuclear|oil|solar|wind|other_renewable)'
                || '_(consumption|electricity)')
            THEN NOT regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        ELSE false END AS unreadable
    FROM cells
)
SELECT file_name, file_line, name, text,
       CASE WHEN bool_or(name IS NULL) OVER line THEN 'too_long'
            WHEN bool_or(unreadable) OVER line THEN 'bad_number' ELSE 'ok' END AS status
FROM judged
WINDOW line AS (PARTITION BY file_name, file_line)
