WITH marked AS (
    SELECT scenario_id,
           CASE WHEN label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
                THEN prediction = label END AS is_right
    FROM predictions
)
SELECT scenario_id,
       count(is_right) AS n_test,
       count(*) - count(is_right) AS n_skipped,
       count(*) FILTER (is_right) AS n_correct,
       count(*) FILTER (is_right) / nullif(count(is_right), 0) AS accuracy
FROM marked
GROUP BY scenario_id
