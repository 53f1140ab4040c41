-- Keyed current-image table, latest ingested version per key.
SELECT dataset, split, position, image_id, height, width, pixels, writer_id, captured_at, ingested_at FROM (
  SELECT dataset, lower(trim(split)) AS split, position, image_id, height, width, pixels, writer_id, captured_at,
         ingested_at,
         row_number() OVER (PARTITION BY dataset, lower(trim(split)), position ORDER BY ingested_at DESC, image_id DESC) AS rn
  FROM digit_images WHERE lower(trim(split)) IN ('train', 'test')
) WHERE rn = 1
