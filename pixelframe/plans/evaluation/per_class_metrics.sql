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
SELECT scenario_id, label, class_name, n_actual, n_predicted, n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_correct / nullif(n_actual, 0), 0) AS class_recall,
       coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS f1
FROM counted JOIN class_names USING (label)
