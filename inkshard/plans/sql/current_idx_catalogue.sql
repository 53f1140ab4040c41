-- Current version of every path with the number of versions and the previous one.
WITH v AS (
  SELECT DISTINCT ON (path, modified_at) path, modified_at, length, content IS NOT NULL AS readable FROM idx_files
), r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn,
         lead(modified_at) OVER (PARTITION BY path ORDER BY modified_at DESC) AS previous_modified_at,
         count(*) OVER (PARTITION BY path) AS versions
  FROM v
)
SELECT path, modified_at, length, readable, versions::INT AS versions, previous_modified_at FROM r WHERE rn = 1
