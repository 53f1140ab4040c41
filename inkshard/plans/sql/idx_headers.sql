-- Header catalogue: one row per path from its latest version.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn FROM idx_files
  ) WHERE rn = 1
), f AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name,
         modified_at, length, content, hex(content) AS hx, octet_length(content) AS clen,
         CASE regexp_extract(regexp_extract(path, '([^/]*)$', 1), '-idx([13])-ubyte(-([0-9]+))?$', 1)
              WHEN '3' THEN 'images' WHEN '1' THEN 'labels' ELSE 'other' END AS kind
  FROM cur
), w AS (
  SELECT *,
    CASE WHEN kind <> 'other' AND clen >= 4 THEN ('0x' || substr(hx, 1, 8))::BIGINT END AS magic,
    CASE WHEN kind <> 'other' AND clen >= 8 THEN ('0x' || substr(hx, 9, 8))::BIGINT END AS n,
    CASE WHEN kind = 'images' AND clen >= 12 THEN ('0x' || substr(hx, 17, 8))::BIGINT::INT END AS height,
    CASE WHEN kind = 'images' AND clen >= 16 THEN ('0x' || substr(hx, 25, 8))::BIGINT::INT END AS width
  FROM f
)
SELECT path, folder, file_name, modified_at, length, kind, magic, n, height, width,
  CASE WHEN content IS NULL THEN 'unreadable'
       WHEN kind = 'other' THEN 'not_idx'
       WHEN clen < CASE WHEN kind = 'images' THEN 16 ELSE 8 END THEN 'short_header'
       WHEN magic <> CASE WHEN kind = 'images' THEN 2051 ELSE 2049 END THEN 'bad_magic'
       WHEN length::HUGEINT <> CASE WHEN kind = 'images' THEN 16 + n::HUGEINT * height * width ELSE 8 + n::HUGEINT END
            THEN 'bad_length'
       ELSE 'ok' END AS status
FROM w
