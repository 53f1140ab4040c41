-- Header counts of every folder split with at least one of its files.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn FROM idx_files
  ) WHERE rn = 1
), f AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name,
         length, content IS NOT NULL AS readable, hex(content) AS hx, octet_length(content) AS clen,
         CASE regexp_extract(regexp_extract(path, '([^/]*)$', 1), '-idx([13])-ubyte(-([0-9]+))?$', 1)
              WHEN '3' THEN 'images' WHEN '1' THEN 'labels' ELSE 'other' END AS kind
  FROM cur
), w AS (
  SELECT *,
    CASE WHEN kind <> 'other' AND clen >= 4 THEN ('0x' || substr(hx, 1, 8))::BIGINT END AS magic,
    CASE WHEN kind <> 'other' AND clen >= 8 THEN ('0x' || substr(hx, 9, 8))::BIGINT END AS n,
    CASE WHEN kind = 'images' AND clen >= 12 THEN ('0x' || substr(hx, 17, 8))::BIGINT END AS height,
    CASE WHEN kind = 'images' AND clen >= 16 THEN ('0x' || substr(hx, 25, 8))::BIGINT END AS width,
    CASE WHEN kind = 'labels' AND clen > 8
         THEN list_max(list_transform(range(clen - 8), lambda i: ('0x' || substr(hx, 17 + 2 * i, 2))::INT)) END AS label_max
  FROM f
), h AS (
  SELECT *,
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN kind = 'other' THEN 'not_idx'
         WHEN clen < CASE WHEN kind = 'images' THEN 16 ELSE 8 END THEN 'short_header'
         WHEN magic <> CASE WHEN kind = 'images' THEN 2051 ELSE 2049 END THEN 'bad_magic'
         WHEN length::HUGEINT <> CASE WHEN kind = 'images' THEN 16 + n::HUGEINT * height * width ELSE 8 + n::HUGEINT END
              THEN 'bad_length'
         ELSE 'ok' END AS status
  FROM w
), named AS (
  SELECT *,
    regexp_extract(file_name, '^(train|t10k)-(images|labels)-idx[13]-ubyte(-([0-9]+))?$', 1) AS prefix,
    regexp_extract(file_name, '^(train|t10k)-(images|labels)-idx[13]-ubyte(-([0-9]+))?$', 2) AS role,
    nullif(regexp_extract(file_name, '-ubyte-([0-9]+)$', 1), '')::BIGINT AS k
  FROM h WHERE kind <> 'other'
), roles AS (
  SELECT * FROM named WHERE prefix <> '' AND role = kind
), choice AS (
  SELECT folder, CASE WHEN bool_or(k IS NULL) THEN NULL ELSE min(k) END AS train_k
  FROM roles WHERE prefix = 'train' GROUP BY folder
), sel AS (
  SELECT r.*, CASE WHEN prefix = 'train' THEN 'train' ELSE 'test' END AS split,
         CASE WHEN prefix = 'train' THEN coalesce(c.train_k, 1) ELSE 1 END AS copies
  FROM roles r LEFT JOIN choice c USING (folder)
  WHERE (prefix = 't10k' AND k IS NULL) OR (prefix = 'train' AND k IS NOT DISTINCT FROM c.train_k)
), splits AS (
  SELECT DISTINCT folder, s AS split FROM h, (VALUES ('train'), ('test')) t(s) WHERE kind <> 'other'
), pairs AS (
  SELECT sp.folder, sp.split, coalesce(i.copies, l.copies) AS copies,
         i.file_name AS i_name, i.readable AS i_readable, i.status AS i_status, i.n AS i_n,
         l.file_name AS l_name, l.readable AS l_readable, l.status AS l_status, l.n AS l_n, l.label_max
  FROM splits sp
  LEFT JOIN sel i ON i.folder = sp.folder AND i.split = sp.split AND i.role = 'images'
  LEFT JOIN sel l ON l.folder = sp.folder AND l.split = sp.split AND l.role = 'labels'
), checked AS (
  SELECT *,
    CASE WHEN i_name IS NULL THEN 'missing' WHEN NOT i_readable THEN 'unreadable'
         WHEN i_status IN ('short_header', 'bad_magic', 'bad_length') THEN i_status
         WHEN l_name IS NULL THEN 'missing' WHEN NOT l_readable THEN 'unreadable'
         WHEN l_status IN ('short_header', 'bad_magic', 'bad_length') THEN l_status
         WHEN i_n <> l_n THEN 'count_mismatch'
         WHEN coalesce(label_max, 0) > 9 THEN 'label_out_of_range' END AS reason,
    CASE WHEN i_name IS NULL THEN NULL WHEN NOT i_readable THEN i_name
         WHEN i_status IN ('short_header', 'bad_magic', 'bad_length') THEN i_name
         WHEN l_name IS NULL THEN NULL WHEN NOT l_readable THEN l_name
         WHEN l_status IN ('short_header', 'bad_magic', 'bad_length') THEN l_name
         WHEN i_n <> l_n THEN NULL
         WHEN coalesce(label_max, 0) > 9 THEN l_name END AS failing_file
  FROM pairs
)
SELECT folder, split, coalesce(copies, 1)::INT AS copies,
       CASE WHEN i_status = 'ok' THEN i_n END AS n_images, CASE WHEN l_status = 'ok' THEN l_n END AS n_labels
FROM checked WHERE i_name IS NOT NULL OR l_name IS NOT NULL
