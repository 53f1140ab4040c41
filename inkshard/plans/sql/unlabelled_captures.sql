-- Clean captures without a usable current label.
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
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dataset, lower(trim(split)) AS split, position, label_id, label, labelled_at,
           row_number() OVER (PARTITION BY dataset, lower(trim(split)), position
                              ORDER BY labelled_at DESC, label_id DESC) AS rn
    FROM digit_labels WHERE lower(trim(split)) IN ('train', 'test')
  ) WHERE rn = 1
)
SELECT c.dataset, c.split, c.position, c.image_id,
  CASE WHEN l.dataset IS NULL THEN 'no_label' WHEN l.label IS NULL THEN 'null_label' ELSE 'out_of_range' END AS reason
FROM clean c LEFT JOIN cur l ON c.dataset = l.dataset AND c.split = l.split AND c.position = l.position
WHERE l.dataset IS NULL OR l.label IS NULL OR l.label NOT BETWEEN 0 AND 9
