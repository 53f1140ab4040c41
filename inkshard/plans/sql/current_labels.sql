-- One current labelling decision per key.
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
  SELECT dataset, split, position, count(DISTINCT label_id) AS decisions, count(DISTINCT label) AS distinct_labels
  FROM l GROUP BY ALL
)
SELECT c.dataset, c.split, c.position, c.label_id, c.label, c.labelled_at, a.decisions, a.distinct_labels,
  CASE WHEN c.label IS NULL THEN 'null_label' WHEN c.label BETWEEN 0 AND 9 THEN 'ok' ELSE 'out_of_range' END AS status
FROM cur c JOIN agg a USING (dataset, split, position)
