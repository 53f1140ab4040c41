-- Element-wise mean training image per dataset and label.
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
), tr AS (SELECT * FROM pairs WHERE split = 'train'), e AS (
  SELECT dataset, label, i, ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INT / 255.0::DOUBLE AS v
  FROM tr, range(octet_length(pixels)) t(i)
), m AS (SELECT dataset, label, i, avg(v) AS m FROM e GROUP BY ALL),
c AS (SELECT dataset, label, count(*) AS n FROM tr GROUP BY ALL)
SELECT c.dataset, c.label, c.n, list(m.m ORDER BY m.i) AS mean_features
FROM c JOIN m USING (dataset, label) GROUP BY c.dataset, c.label, c.n
