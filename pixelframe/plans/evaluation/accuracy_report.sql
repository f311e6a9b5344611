WITH newest AS (
    SELECT scenario_id, label, prediction
    FROM predictions
    QUALIFY row_number() OVER (
        PARTITION BY scenario_id, image_id ORDER BY scored_at DESC, prediction_id DESC
    ) = 1
), judged AS (
    SELECT scenario_id, prediction = label AS is_right
    FROM newest
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
), counted AS (
    SELECT scenario_id, scenario_name,
           count(is_right) AS n_test,
           count(*) FILTER (is_right) AS n_correct
    FROM scenarios LEFT JOIN judged USING (scenario_id)
    GROUP BY scenario_id, scenario_name
)
SELECT *,
       n_correct / nullif(n_test, 0) AS accuracy,
       'Accuracy: ' || (n_correct / nullif(n_test, 0)) AS report
FROM counted
