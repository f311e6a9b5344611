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
), by_channel AS (
    SELECT image_id, collection, ['red', 'green', 'blue'][channel_no + 1] AS channel, level
    FROM samples
    WHERE channels = 3
    UNION ALL
    SELECT image_id, collection, 'gray', level FROM grays
)
SELECT collection, channel,
       count(DISTINCT image_id) AS n_images,
       count(*) AS n_values,
       avg(level) / 255 AS mean_value,
       stddev_pop(level) / 255 AS std_value,
       min(level) / 255 AS min_value,
       max(level) / 255 AS max_value
FROM by_channel
GROUP BY collection, channel
