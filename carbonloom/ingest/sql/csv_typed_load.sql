WITH split AS (
    SELECT file_name, file_line, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM emission_csv_lines
    WHERE file_line != 1
), typed AS (
    SELECT *,
           list_transform(f[2:4], lambda x:
               if(regexp_full_match(x, ' *[+-]?\d+ *'), try_cast(x AS BIGINT), NULL)) AS integers,
           list_transform(f[5:6], lambda x:
               if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
                  try_cast(x AS DOUBLE), NULL)) AS doubles
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN len(f) != 6 THEN 'field_count'
        WHEN list_count(f[2:6]) != list_count(integers) + list_count(doubles)
             OR integers[3] NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT file_name, file_line, status, f[1] AS iso_code, integers[1] AS gas_id,
       integers[2] AS fonte_poluente_id, integers[3]::INT AS ano, doubles[1] AS emissao,
       doubles[2] AS emissao_cumulativa
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, file_line, status FROM judged WHERE status != 'ok'
