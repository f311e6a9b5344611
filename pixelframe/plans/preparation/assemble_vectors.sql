WITH vectors AS (
    SELECT vec_id,
           label::BIGINT AS label,
           CASE WHEN len(embedding) > 0
                 AND len(list_filter(embedding, lambda v: isfinite(v))) = len(embedding)
                THEN embedding::DOUBLE[] END AS features
    FROM embeddings
)
SELECT vec_id, label,
       len(features)::INT AS n_features,
       features[1] AS first_feature,
       features[-1] AS last_feature,
       list_sum(list_transform(features, lambda v, i: abs(v) * i)) AS weighted_abs_sum
FROM vectors
