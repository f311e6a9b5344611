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
), digests AS (
    SELECT image_id,
           count(*)::INT AS n_samples,
           sum(level)::BIGINT AS sample_sum,
           sum(level * (pixel_no * channels + channel_no + 1))::DOUBLE AS weighted_sum
    FROM samples
    GROUP BY image_id
)
SELECT image_id, label, n_samples, sample_sum, weighted_sum
FROM planar_images LEFT JOIN digests USING (image_id)
