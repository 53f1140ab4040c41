-- One row per label record of every usable label file.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn FROM idx_files
  ) WHERE rn = 1
), ok AS (
  SELECT path, hex(content) AS hx, ('0x' || substr(hex(content), 9, 8))::BIGINT AS n FROM cur
  WHERE regexp_matches(path, '-idx1-ubyte(-[0-9]+)?$') AND content IS NOT NULL AND octet_length(content) >= 8
    AND ('0x' || substr(hex(content), 1, 8))::BIGINT = 2049
    AND length = 8 + ('0x' || substr(hex(content), 9, 8))::BIGINT
)
SELECT path, i AS sample_id, ('0x' || substr(hx, 17 + 2 * i, 2))::INT AS label
FROM ok, range(n) t(i)
