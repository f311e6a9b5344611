WITH counted AS (
    SELECT scenario_id, label, prediction::BIGINT AS predicted_label, count(*) AS n
    FROM predictions
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    GROUP BY ALL
), matrix_rows AS (
    SELECT scenario_id, unnest(range(10)) AS label
    FROM (SELECT DISTINCT scenario_id FROM counted)
), cells AS (
    SELECT scenario_id, label, unnest(range(10)) AS predicted_label FROM matrix_rows
)
SELECT scenario_id, label, predicted_label,
       coalesce(n, 0) AS n_rows,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY scenario_id, label) AS label_share
FROM cells LEFT JOIN counted USING (scenario_id, label, predicted_label)
