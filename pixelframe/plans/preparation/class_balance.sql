WITH per_class AS (
    SELECT collection, label AS given, unnest(range(10)) AS class_no
    FROM (SELECT DISTINCT image_id, collection, label FROM png_images)
), counted AS (
    SELECT collection,
           class_no AS label,
           count(*) FILTER (given = class_no) AS n_images,
           count(*) FILTER (given BETWEEN 0 AND 9) AS n_labelled,
           count(*) AS n_all
    FROM per_class
    GROUP BY collection, class_no
)
SELECT collection, label, class_name, n_images,
       n_images / nullif(n_labelled, 0) AS share,
       n_all - n_labelled AS n_unlabelled
FROM counted JOIN class_names USING (label)
