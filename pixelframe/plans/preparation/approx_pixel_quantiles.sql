WITH stored AS (
    SELECT image_id, collection, label, height, width, channels,
           unnest(range(octet_length(pixels))) AS byte_no,
           unnest(regexp_extract_all(hex(pixels), '..')) AS digits
    FROM planar_images
    WHERE height > 0 AND width > 0 AND channels IN (1, 3)
      AND octet_length(pixels) = height::HUGEINT * width * channels
), samples AS (
    SELECT image_id, collection, label, height, width, channels, digits,
           byte_no // (height * width) AS channel_no,
           byte_no % (height * width) AS pixel_no,
           ('0x' || digits)::BIGINT AS level
    FROM stored
), grays AS (
    SELECT image_id, collection, label, height, width, channels, pixel_no,
           CASE WHEN channels = 1 THEN sum(level)
                ELSE (sum(level * [19595, 38470, 7471][channel_no + 1]) + 32768) // 65536
           END::BIGINT AS level
    FROM samples
    GROUP BY image_id, collection, label, height, width, channels, pixel_no
), ranked AS (
    SELECT pixel_no::INT AS feature_no,
           level / 255 AS feature,
           count(*) OVER (PARTITION BY pixel_no ORDER BY level) AS n_up_to,
           count(*) OVER (PARTITION BY pixel_no) AS n_images
    FROM grays
    WHERE height = 32 AND width = 32
)
SELECT feature_no, n_images,
       min(feature) FILTER (n_up_to >= 0.05::DOUBLE * n_images) AS q05,
       min(feature) FILTER (n_up_to >= 0.25::DOUBLE * n_images) AS q25,
       min(feature) FILTER (n_up_to >= 0.5::DOUBLE * n_images) AS q50,
       min(feature) FILTER (n_up_to >= 0.75::DOUBLE * n_images) AS q75,
       min(feature) FILTER (n_up_to >= 0.95::DOUBLE * n_images) AS q95
FROM ranked
GROUP BY feature_no, n_images
