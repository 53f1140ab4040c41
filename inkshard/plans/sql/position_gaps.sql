-- Runs of missing positions strictly inside each dataset split.
WITH p AS (
  SELECT DISTINCT dataset, lower(trim(split)) AS split, position FROM digit_images
  WHERE lower(trim(split)) IN ('train', 'test')
), n AS (
  SELECT *, lead(position) OVER (PARTITION BY dataset, split ORDER BY position) AS nxt FROM p
)
SELECT dataset, split, position + 1 AS first_missing, nxt - 1 AS last_missing, nxt - position - 1 AS missing
FROM n WHERE nxt > position + 1
