-- One-hot targets of usable current labels.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dataset, lower(trim(split)) AS split, position, label_id, label, labelled_at,
           row_number() OVER (PARTITION BY dataset, lower(trim(split)), position
                              ORDER BY labelled_at DESC, label_id DESC) AS rn
    FROM digit_labels WHERE lower(trim(split)) IN ('train', 'test')
  ) WHERE rn = 1
)
SELECT dataset, split, position, label, list_transform(range(10), lambda k: CASE WHEN k = label THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS target FROM cur WHERE label BETWEEN 0 AND 9
