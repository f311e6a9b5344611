WITH newest AS (
    SELECT scenario_id, image_id, prediction = label AS is_right
    FROM predictions
    WHERE label BETWEEN 0 AND 9 AND prediction IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    QUALIFY row_number() OVER (
        PARTITION BY scenario_id, image_id ORDER BY scored_at DESC, prediction_id DESC
    ) = 1
), baseline AS (
    SELECT newest.*
    FROM newest JOIN scenarios USING (scenario_id)
    WHERE scenario_name = 'baseline'
), counted AS (
    SELECT newest.scenario_id,
           count(*) AS n_pairs,
           count(*) FILTER (newest.is_right AND NOT baseline.is_right) AS n_wins,
           count(*) FILTER (baseline.is_right AND NOT newest.is_right) AS n_losses
    FROM newest JOIN baseline USING (image_id)
    WHERE newest.scenario_id <> baseline.scenario_id
    GROUP BY newest.scenario_id
)
SELECT *,
       (n_wins - n_losses) / n_pairs AS gain,
       coalesce(pow(n_wins - n_losses, 2) / nullif(n_wins + n_losses, 0), 0) AS chi_square,
       chi_square > 3.841459 AS significant
FROM counted
