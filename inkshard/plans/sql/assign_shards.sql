-- Four contiguous shards of the postal-forms training set, remainder dropped.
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
), pairs AS (
  SELECT c.dataset, c.split, c.position, c.image_id, c.height, c.width, c.pixels, c.writer_id, l.label
  FROM clean c JOIN cur l ON c.dataset = l.dataset AND c.split = l.split AND c.position = l.position
  WHERE l.label BETWEEN 0 AND 9
), prep AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, split ORDER BY position) - 1 AS sample_id FROM pairs
), s AS (
  SELECT *, count(*) OVER () AS n FROM prep WHERE dataset = 'postal-forms' AND split = 'train'
)
SELECT sample_id, position, label, (sample_id // (n // 4))::INT AS shard FROM s WHERE sample_id < (n // 4) * 4
