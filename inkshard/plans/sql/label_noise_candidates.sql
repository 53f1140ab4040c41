-- Labelled clean captures whose label differs from the majority label of identical images.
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
), votes AS (
  SELECT height, width, pixels, label, count(*) AS votes FROM pairs GROUP BY ALL
), maj AS (
  SELECT height, width, pixels, arg_max(label, votes * 100 - label) AS majority_label, max(votes) AS majority_votes,
         sum(votes) AS members
  FROM votes GROUP BY height, width, pixels HAVING sum(votes) >= 2
)
SELECT p.dataset, p.split, p.position, p.image_id, p.label, m.majority_label, m.majority_votes, m.members::BIGINT AS members
FROM pairs p JOIN maj m ON p.height = m.height AND p.width = m.width AND p.pixels = m.pixels
WHERE p.label <> m.majority_label
