-- The draw is the first 13 hex digits of the MD5 of purpose, seed and key, as a fraction.
SELECT image_id, label,
       CASE WHEN ('0x' || left(md5('side:42:' || image_id), 13))::BIGINT / pow(16, 13) < 0.8
            THEN 'train' ELSE 'test' END AS side
FROM png_images
