-- Label keys with no captured image at all.
WITH l AS (
  SELECT dataset, lower(trim(split)) AS split, position, label_id, label, labelled_at FROM digit_labels
  WHERE lower(trim(split)) IN ('train', 'test')
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dataset, lower(trim(split)) AS split, position, label_id, label, labelled_at,
           row_number() OVER (PARTITION BY dataset, lower(trim(split)), position
                              ORDER BY labelled_at DESC, label_id DESC) AS rn
    FROM digit_labels WHERE lower(trim(split)) IN ('train', 'test')
  ) WHERE rn = 1
), agg AS (
  SELECT dataset, split, position, count(DISTINCT label_id) AS decisions, max(labelled_at) AS last_labelled_at
  FROM l GROUP BY ALL
)
SELECT a.dataset, a.split, a.position, a.decisions, c.label AS current_label, a.last_labelled_at
FROM agg a JOIN cur c USING (dataset, split, position)
WHERE NOT EXISTS (
  SELECT 1 FROM digit_images i
  WHERE i.dataset = a.dataset AND lower(trim(i.split)) = a.split AND i.position = a.position
)
