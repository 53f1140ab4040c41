-- Plain element-wise mean of the winning shard weights of every complete round.
WITH resolved AS (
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
), t AS (
  SELECT run_id, list_filter(string_split_regex(trim(argv), '\s+'), lambda x: x <> '') AS tok FROM run_requests
), flags AS (
  SELECT run_id, tok, len(tok) AS n,
    coalesce(list_bool_and(list_transform(list_filter(range(len(tok)), lambda i: i % 2 = 0),
             lambda i: tok[i + 1] IN ('-p', '--path', '-t', '--tasks', '-s', '--scale', '-c', '--caching'))), true) AS flags_ok,
    list_max(list_filter(range(0, greatest(len(tok) - 1, 0), 2), lambda i: tok[i + 1] IN ('-p', '--path'))) AS ip,
    list_max(list_filter(range(0, greatest(len(tok) - 1, 0), 2), lambda i: tok[i + 1] IN ('-t', '--tasks'))) AS it,
    list_max(list_filter(range(0, greatest(len(tok) - 1, 0), 2), lambda i: tok[i + 1] IN ('-s', '--scale'))) AS isc,
    list_max(list_filter(range(0, greatest(len(tok) - 1, 0), 2), lambda i: tok[i + 1] IN ('-c', '--caching'))) AS ic
  FROM t
), vals AS (
  SELECT run_id, n % 2 = 0 AND flags_ok AS shape_ok,
    CASE WHEN ip IS NOT NULL THEN tok[ip + 2] END AS path_v,
    CASE WHEN it IS NOT NULL THEN tok[it + 2] END AS tasks_v,
    CASE WHEN isc IS NOT NULL THEN tok[isc + 2] END AS scale_v,
    CASE WHEN ic IS NOT NULL THEN tok[ic + 2] END AS cache_v
  FROM flags
), parsed AS (
  SELECT run_id, shape_ok, path_v,
    CASE WHEN tasks_v IS NULL THEN 4 WHEN regexp_full_match(tasks_v, '[+-]?[0-9]{1,9}') THEN tasks_v::INT END AS shards,
    CASE WHEN scale_v IS NULL THEN 1 WHEN regexp_full_match(scale_v, '[+-]?[0-9]{1,9}') THEN scale_v::INT END AS copies,
    CASE WHEN cache_v IS NULL THEN 0 WHEN regexp_full_match(cache_v, '[+-]?[0-9]{1,9}') THEN cache_v::INT END AS cache_i
  FROM vals
), named_files AS (
  SELECT *, regexp_replace(path_v, '/+$', '') AS folder,
    CASE WHEN path_v IS NOT NULL AND copies IS NOT NULL THEN regexp_replace(path_v, '/+$', '') || '/train-images-idx3-ubyte'
         || CASE WHEN copies > 1 THEN '-' || copies::VARCHAR ELSE '' END END AS train_images,
    CASE WHEN path_v IS NOT NULL AND copies IS NOT NULL THEN regexp_replace(path_v, '/+$', '') || '/train-labels-idx1-ubyte'
         || CASE WHEN copies > 1 THEN '-' || copies::VARCHAR ELSE '' END END AS train_labels,
    CASE WHEN path_v IS NOT NULL THEN regexp_replace(path_v, '/+$', '') || '/t10k-images-idx3-ubyte' END AS test_images,
    CASE WHEN path_v IS NOT NULL THEN regexp_replace(path_v, '/+$', '') || '/t10k-labels-idx1-ubyte' END AS test_labels
  FROM parsed
), run_files AS (
  SELECT run_id, r.role, r.path FROM named_files,
    (SELECT unnest([{'role': 'train_images', 'path': train_images}, {'role': 'train_labels', 'path': train_labels},
                    {'role': 'test_images', 'path': test_images}, {'role': 'test_labels', 'path': test_labels}]) AS r)
  WHERE r.path IS NOT NULL
), files AS (
  SELECT r.run_id, r.role, h.path AS found, h.readable, h.status, h.kind, h.n, h.label_max
  FROM run_files r LEFT JOIN h ON h.path = r.path
), per_run AS (
  SELECT run_id,
    bool_or(found IS NULL OR NOT readable) AS missing,
    bool_or(status IN ('short_header', 'bad_magic', 'bad_length', 'not_idx') OR coalesce(label_max, 0) > 9
            OR (found IS NOT NULL AND kind <> CASE WHEN role LIKE '%images' THEN 'images' ELSE 'labels' END)) AS invalid,
    max(CASE WHEN role = 'train_images' THEN n END) AS n_ti, max(CASE WHEN role = 'train_labels' THEN n END) AS n_tl,
    max(CASE WHEN role = 'test_images' THEN n END) AS n_si, max(CASE WHEN role = 'test_labels' THEN n END) AS n_sl,
    bool_or(CASE WHEN role = 'train_images' THEN readable END) AS ti_readable
  FROM files GROUP BY run_id
), decided AS (
  SELECT nf.*, pr.n_ti, pr.ti_readable,
    CASE WHEN NOT (shape_ok AND path_v IS NOT NULL AND shards IS NOT NULL AND copies IS NOT NULL AND cache_i IS NOT NULL)
              THEN 'bad_arguments'
         WHEN shards < 1 THEN 'bad_shards'
         WHEN copies < 1 THEN 'bad_scale'
         WHEN coalesce(pr.missing, true) THEN 'missing_files'
         WHEN pr.invalid OR coalesce(pr.n_ti <> pr.n_tl OR pr.n_si <> pr.n_sl, false) THEN 'invalid_files'
         WHEN shards > pr.n_ti THEN 'too_many_shards' END AS reason
  FROM named_files nf LEFT JOIN per_run pr USING (run_id)
)
SELECT run_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
  CASE WHEN path_v IS NOT NULL THEN folder END AS folder, shards, copies, coalesce(cache_i = 1, false) AS caching,
  train_images, train_labels, test_images, test_labels,
  CASE WHEN ti_readable THEN n_ti END AS n_train
FROM decided
), accepted AS (
  SELECT run_id, shards FROM resolved WHERE status = 'accepted'
), d AS (
  SELECT DISTINCT * FROM shard_reports
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, round, shard ORDER BY reported_at, attempt) AS rn
  FROM d WHERE params IS NOT NULL
), winners AS (
  SELECT run_id, round, shard, attempt, n, train_loss, train_accuracy, layers, params::DOUBLE[] AS params
  FROM ranked WHERE rn = 1
), valid AS (
  SELECT w.* FROM winners w JOIN accepted a USING (run_id) WHERE w.shard >= 0 AND w.shard < a.shards
), complete AS (
  SELECT v.run_id, v.round FROM valid v JOIN accepted a USING (run_id)
  GROUP BY v.run_id, v.round, a.shards HAVING count(DISTINCT v.shard) = a.shards
), done AS (
  SELECT v.* FROM valid v JOIN complete c USING (run_id, round)
), elems AS (
  SELECT run_id, round, i, avg(x) AS m FROM done, unnest(params) WITH ORDINALITY AS t(x, i) GROUP BY ALL
)
SELECT e.run_id, e.round, (SELECT first(layers) FROM done d2 WHERE d2.run_id = e.run_id AND d2.round = e.round) AS layers,
       list(e.m ORDER BY e.i) AS params
FROM elems e GROUP BY e.run_id, e.round
