WITH usable AS (
    SELECT scenario_id, label, probability, probability[label + 1] AS own
    FROM predictions
    WHERE label BETWEEN 0 AND 9
      AND len(probability) = 10
      AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 10
), measured AS (
    SELECT scenario_id,
           -ln(greatest(own, 1e-15)) AS loss,
           list_sum(list_transform(probability, lambda p, i: pow(p - (i = label + 1)::INT, 2)))
               AS squared_error,
           len(list_filter(probability, lambda p, i: p > own OR (p = own AND i <= label)))
               AS n_ahead
    FROM usable
)
SELECT scenario_id,
       count(*) AS n_rows,
       avg(loss) AS log_loss,
       avg(squared_error) AS brier_score,
       count(*) FILTER (n_ahead < 3) / count(*) AS top3_accuracy,
       count(*) FILTER (n_ahead < 5) / count(*) AS top5_accuracy
FROM measured
GROUP BY scenario_id
