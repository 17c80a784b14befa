WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM quantized AS query
    JOIN quantized AS other ON query.vec_id % 50 = 0 AND other.vec_id != query.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
