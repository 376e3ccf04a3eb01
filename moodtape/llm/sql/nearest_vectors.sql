-- The ten nearest embeddings to each of those whose id is a multiple of 100, by comparing all pairs.
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM (SELECT DISTINCT * FROM usable WHERE vec_id % 100 = 0) q
    JOIN usable c ON len(c.vector) = len(q.vector) AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 10
