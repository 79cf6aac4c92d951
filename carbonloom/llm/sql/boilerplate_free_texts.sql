WITH pages AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS host_pages
    FROM (SELECT DISTINCT coalesce(source, '') AS host, text FROM documents WHERE text IS NOT NULL)
), boilerplate AS (
    SELECT host, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM pages)
    GROUP BY host, bare, host_pages
    HAVING bare != '' AND count(DISTINCT text) >= 3 AND count(DISTINCT text) / host_pages > 0.02
), judged AS (
    SELECT doc_id, place, line, bare IS NOT NULL AS removed
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents
    ) LEFT JOIN boilerplate ON host = coalesce(source, '')
        AND bare = trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))
)
SELECT doc_id, source,
       if(count(line) > 0,
          coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''),
          NULL) AS text,
       count(line) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
