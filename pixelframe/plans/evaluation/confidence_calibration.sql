WITH usable AS (
    SELECT scenario_id,
           prediction = label AS is_right,
           probability[prediction::BIGINT + 1] AS confidence
    FROM predictions
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
      AND len(probability) = 10
      AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 10
), binned AS (
    SELECT scenario_id,
           least(floor(confidence * 10), 9)::INT AS bin_no,
           count(*) AS n_rows,
           count(*) FILTER (is_right) AS n_correct,
           count(*) FILTER (is_right) / count(*) AS accuracy,
           avg(confidence) AS mean_confidence
    FROM usable
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY scenario_id) AS row_share
FROM binned
