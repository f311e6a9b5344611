WITH mistakes AS (
    SELECT DISTINCT scenario_id, prediction_id, image_id, label, prediction,
           probability[prediction::BIGINT + 1] AS confidence,
           probability[label + 1] AS label_probability
    FROM predictions
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
      AND prediction <> label
      AND len(probability) = 10
      AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 10
)
SELECT scenario_id,
       (row_number() OVER (PARTITION BY scenario_id ORDER BY confidence DESC, prediction_id))::INT
           AS mistake_rank,
       prediction_id, image_id, label, prediction, confidence, label_probability
FROM mistakes
QUALIFY mistake_rank <= 20
