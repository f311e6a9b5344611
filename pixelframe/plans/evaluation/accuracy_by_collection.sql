WITH counted AS (
    SELECT scenario_id, collection,
           count(*) AS n_test,
           count(*) FILTER (prediction = label) AS n_correct
    FROM predictions
    LEFT JOIN (SELECT DISTINCT image_id, collection FROM png_images) USING (image_id)
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    GROUP BY scenario_id, collection
)
SELECT *,
       n_correct / n_test AS accuracy,
       sum(n_correct) OVER scenario / sum(n_test) OVER scenario AS scenario_accuracy
FROM counted
WINDOW scenario AS (PARTITION BY scenario_id)
