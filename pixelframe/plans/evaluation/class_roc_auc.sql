-- The area under the curve from the positives' rank sum, with tied scores sharing their mean rank.
WITH scores AS (
    SELECT scenario_id, label AS actual, unnest(range(10)) AS class_no, unnest(probability) AS score
    FROM predictions
    WHERE label BETWEEN 0 AND 9
      AND len(probability) = 10
      AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 10
), ranked AS (
    SELECT scenario_id, class_no,
           actual = class_no AS is_positive,
           rank() OVER (PARTITION BY scenario_id, class_no ORDER BY score)
               + (count(*) OVER (PARTITION BY scenario_id, class_no, score) - 1) / 2 AS mean_rank
    FROM scores
), counted AS (
    SELECT scenario_id,
           class_no AS label,
           count(*) FILTER (is_positive) AS n_positive,
           count(*) FILTER (NOT is_positive) AS n_negative,
           sum(mean_rank) FILTER (is_positive) AS rank_sum
    FROM ranked
    GROUP BY scenario_id, class_no
)
SELECT scenario_id, label, n_positive, n_negative,
       (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM counted
