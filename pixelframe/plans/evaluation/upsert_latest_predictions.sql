SELECT scenario_id, image_id, prediction_id, label,
       CASE WHEN NOT isnan(prediction) THEN prediction END AS prediction,
       scored_at
FROM predictions
QUALIFY row_number() OVER (
    PARTITION BY scenario_id, image_id ORDER BY scored_at DESC, prediction_id DESC
) = 1
