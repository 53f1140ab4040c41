-- Keys whose decisions disagree.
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
  SELECT dataset, split, position, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels,
         count(DISTINCT label_id) AS decisions
  FROM l GROUP BY ALL
)
SELECT a.dataset, a.split, a.position, a.labels, a.decisions, c.label AS current_label
FROM agg a JOIN cur c USING (dataset, split, position) WHERE len(a.labels) >= 2
