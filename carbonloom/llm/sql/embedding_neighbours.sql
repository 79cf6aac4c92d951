WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]) AS score
    FROM usable q JOIN usable c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
QUALIFY rank <= 20
