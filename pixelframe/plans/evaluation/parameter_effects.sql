WITH scores AS (
    SELECT scenario_id, model_family, feature_kind, num_trees, max_depth,
           count(*) FILTER (prediction = label) / count(*) AS accuracy
    FROM predictions JOIN scenarios USING (scenario_id)
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    GROUP BY ALL
), pairs AS (
    SELECT model_family, 'num_trees' AS setting,
           a.num_trees::VARCHAR AS from_value, b.num_trees::VARCHAR AS to_value,
           a.accuracy AS low_side, b.accuracy AS high_side
    FROM scores a JOIN scores b USING (model_family, feature_kind)
    WHERE a.num_trees < b.num_trees AND a.max_depth IS NOT DISTINCT FROM b.max_depth
    UNION ALL
    SELECT model_family, 'max_depth', a.max_depth::VARCHAR, b.max_depth::VARCHAR,
           a.accuracy, b.accuracy
    FROM scores a JOIN scores b USING (model_family, feature_kind)
    WHERE a.max_depth < b.max_depth AND a.num_trees IS NOT DISTINCT FROM b.num_trees
    UNION ALL
    SELECT model_family, 'feature_kind', a.feature_kind, b.feature_kind, a.accuracy, b.accuracy
    FROM scores a JOIN scores b USING (model_family)
    WHERE a.feature_kind < b.feature_kind
      AND a.num_trees IS NOT DISTINCT FROM b.num_trees
      AND a.max_depth IS NOT DISTINCT FROM b.max_depth
)
SELECT model_family, setting, from_value, to_value,
       count(*) AS n_pairs,
       count(*) FILTER (high_side > low_side) AS n_improved,
       avg(low_side) AS from_accuracy,
       avg(high_side) AS to_accuracy
FROM pairs
GROUP BY ALL
