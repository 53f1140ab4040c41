-- IDX files per dataset and split: header, then records ordered by position; byte length and MD5.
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
), g AS (
  SELECT dataset, split, count(*) AS n, min(height) AS h, min(width) AS w,
         string_agg(hex(pixels), '' ORDER BY position) AS img_hex,
         string_agg(lpad(printf('%X', label), 2, '0'), '' ORDER BY position) AS lab_hex
  FROM pairs GROUP BY dataset, split
)
SELECT dataset, split, 'images' AS kind, n,
  (16 + n * h * w)::BIGINT AS length,
  md5(unhex('00000803' || lpad(printf('%X', n), 8, '0') || lpad(printf('%X', h), 8, '0') || lpad(printf('%X', w), 8, '0') || img_hex)) AS content_md5
FROM g
UNION ALL
SELECT dataset, split, 'labels' AS kind, n, (8 + n)::BIGINT AS length,
  md5(unhex('00000801' || lpad(printf('%X', n), 8, '0') || lab_hex)) AS content_md5
FROM g
