-- Samples per dataset and split at each cleaning stage.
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
), raw AS (
  SELECT dataset, lower(trim(split)) AS split, count(*) AS raw_rows, count(DISTINCT position) AS keys
  FROM digit_images WHERE lower(trim(split)) IN ('train', 'test') GROUP BY ALL
), c AS (SELECT dataset, split, count(*) AS clean FROM clean GROUP BY ALL),
p AS (SELECT dataset, split, count(*) AS paired FROM pairs GROUP BY ALL)
SELECT r.dataset, r.split, r.raw_rows, r.keys, coalesce(c.clean, 0)::BIGINT AS clean, coalesce(p.paired, 0)::BIGINT AS paired
FROM raw r LEFT JOIN c USING (dataset, split) LEFT JOIN p USING (dataset, split)
