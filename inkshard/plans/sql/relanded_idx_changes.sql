-- Records that differ between a usable version of an IDX file and the one before it.
WITH v AS (
  SELECT path, modified_at, any_value(length) AS length, any_value(hex(content)) AS hx,
         CASE WHEN regexp_matches(path, '-idx3-ubyte(-[0-9]+)?$') THEN 16 ELSE 8 END AS head
  FROM idx_files
  WHERE regexp_matches(path, '-idx[13]-ubyte(-[0-9]+)?$') AND content IS NOT NULL
  GROUP BY path, modified_at
), f AS (
  SELECT *, ('0x' || substr(hx, 9, 8))::BIGINT AS n,
         CASE WHEN head = 16 THEN ('0x' || substr(hx, 17, 8))::BIGINT ELSE 1 END AS h,
         CASE WHEN head = 16 THEN ('0x' || substr(hx, 25, 8))::BIGINT ELSE 1 END AS w
  FROM v WHERE length(hx) >= 2 * head AND ('0x' || substr(hx, 1, 8))::BIGINT = CASE WHEN head = 16 THEN 2051 ELSE 2049 END
), ok AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at) AS version,
         lead(modified_at) OVER (PARTITION BY path ORDER BY modified_at) AS later
  FROM f WHERE length::HUGEINT = head + n::HUGEINT * h * w
), r AS (
  SELECT path, modified_at, later, version, i AS sample_id, h, w, substr(hx, 2 * head + 1 + 2 * i * h * w, 2 * h * w) AS record
  FROM ok, range(n) t(i)
), a AS (SELECT path, later AS modified_at, sample_id, h, w, record FROM r WHERE later IS NOT NULL
), b AS (SELECT path, modified_at, sample_id, h, w, record FROM r WHERE version > 1)
SELECT path, modified_at, sample_id,
  CASE WHEN a.record IS NULL THEN 'insert' WHEN b.record IS NULL THEN 'delete' ELSE 'update' END AS change,
  unhex(a.record) AS old_record, unhex(b.record) AS new_record
FROM a FULL JOIN b USING (path, modified_at, sample_id)
WHERE (a.record, a.h, a.w) IS DISTINCT FROM (b.record, b.h, b.w)
