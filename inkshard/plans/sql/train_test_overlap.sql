-- Test captures byte-identical to a training capture of the same dataset.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dataset, lower(trim(split)) AS split, position, image_id, height, width, pixels, writer_id,
           captured_at, ingested_at,
           row_number() OVER (PARTITION BY dataset, lower(trim(split)), position
                              ORDER BY ingested_at DESC, image_id DESC) AS rn
    FROM digit_images
    WHERE lower(trim(split)) IN ('train', 'test') AND height > 0 AND width > 0
      AND pixels IS NOT NULL AND octet_length(pixels) = height * width
  ) WHERE rn = 1
)
SELECT t.dataset, t.position, t.image_id, count(*) AS train_matches, min(r.position) AS first_train_position
FROM clean t JOIN clean r ON t.dataset = r.dataset AND t.height = r.height AND t.width = r.width AND t.pixels = r.pixels
WHERE t.split = 'test' AND r.split = 'train'
GROUP BY t.dataset, t.position, t.image_id
