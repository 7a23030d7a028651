WITH components AS (
    SELECT vec_id, unnest(range(len(embedding) + 1)) AS place,
           floor(256 * unnest(list_append(embedding, 0))::DOUBLE)::BIGINT AS component
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.component * other.component)::BIGINT AS score
    FROM components AS query JOIN components AS other USING (place)
    WHERE query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
