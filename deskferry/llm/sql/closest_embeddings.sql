WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, sum(asked.x * other.x)::BIGINT AS score
    FROM components asked JOIN components other USING (place)
    WHERE asked.vec_id % 100 = 0 AND asked.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
