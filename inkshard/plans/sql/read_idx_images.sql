-- One row per image record of every usable image file, bytes unchanged.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn FROM idx_files
  ) WHERE rn = 1
), h AS (
  SELECT path, length, hex(content) AS hx FROM cur
  WHERE regexp_matches(path, '-idx3-ubyte(-[0-9]+)?$') AND content IS NOT NULL AND octet_length(content) >= 16
), ok AS (
  SELECT path, hx, ('0x' || substr(hx, 9, 8))::BIGINT AS n, ('0x' || substr(hx, 17, 8))::BIGINT AS h,
         ('0x' || substr(hx, 25, 8))::BIGINT AS w
  FROM h
  WHERE ('0x' || substr(hx, 1, 8))::BIGINT = 2051
    AND length::HUGEINT = 16 + ('0x' || substr(hx, 9, 8))::BIGINT::HUGEINT * ('0x' || substr(hx, 17, 8))::BIGINT * ('0x' || substr(hx, 25, 8))::BIGINT
)
SELECT path, i AS sample_id, h::INT AS height, w::INT AS width, unhex(substr(hx, 33 + 2 * i * h * w, 2 * h * w)) AS pixels
FROM ok, range(n) t(i)
