WITH newest AS (
    SELECT *
    FROM predictions
    WHERE len(probability) = 10
      AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 10
    QUALIFY row_number() OVER (
        PARTITION BY scenario_id, image_id ORDER BY scored_at DESC, prediction_id DESC
    ) = 1
), labelled AS (
    SELECT image_id, count(*) OVER (PARTITION BY image_id) AS n_scenarios, label
    FROM newest
    QUALIFY row_number() OVER (
        PARTITION BY image_id ORDER BY scored_at DESC, prediction_id DESC
    ) = 1
), means AS (
    SELECT image_id, class_no,
           avg(p) AS mean_p,
           max(avg(p)) OVER (PARTITION BY image_id) AS confidence
    FROM (SELECT image_id, unnest(range(10)) AS class_no, unnest(probability) AS p FROM newest)
    GROUP BY image_id, class_no
)
SELECT image_id, n_scenarios, label, confidence, min(class_no)::DOUBLE AS prediction
FROM labelled JOIN means USING (image_id)
WHERE mean_p >= confidence - 1e-9
GROUP BY ALL
