WITH scores AS (
    SELECT scenario_id, scenario_name,
           count(*) AS n_test,
           count(*) FILTER (prediction = label) / count(*) AS accuracy
    FROM predictions JOIN scenarios USING (scenario_id)
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    GROUP BY scenario_id, scenario_name
)
SELECT *,
       (rank() OVER (ORDER BY accuracy DESC))::INT AS accuracy_rank,
       accuracy - (SELECT accuracy FROM scores WHERE scenario_name = 'baseline') AS gain
FROM scores
