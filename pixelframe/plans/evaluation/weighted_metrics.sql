WITH per_class AS (
    SELECT scenario_id, label AS actual, prediction, unnest(range(10)) AS class_no
    FROM predictions
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
), counted AS (
    SELECT scenario_id,
           class_no AS label,
           count(*) FILTER (actual = class_no) AS n_actual,
           count(*) FILTER (prediction = class_no) AS n_predicted,
           count(*) FILTER (actual = class_no AND prediction = class_no) AS n_correct
    FROM per_class
    GROUP BY scenario_id, class_no
)
SELECT scenario_id,
       sum(n_actual)::BIGINT AS n_test,
       sum(n_actual * coalesce(n_correct / nullif(n_predicted, 0), 0)) / sum(n_actual)
           AS weighted_precision,
       sum(n_actual * (2 * n_correct / (n_actual + n_predicted))) / sum(n_actual) AS weighted_f1,
       avg(n_correct / n_actual) AS macro_recall,
       avg(2 * n_correct / (n_actual + n_predicted)) AS macro_f1
FROM counted
WHERE n_actual > 0
GROUP BY scenario_id
