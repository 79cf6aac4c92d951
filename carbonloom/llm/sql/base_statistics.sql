WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (
        SELECT doc_id, place
        FROM (
            SELECT doc_id, unnest(range(len(words) - 2)) AS place, unnest(words[:-3]) AS a,
                   unnest(words[2:-2]) AS b, unnest(words[3:]) AS c
            FROM split WHERE len(words) > 2
        )
        QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
    ), range(3) shifts (shift)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
