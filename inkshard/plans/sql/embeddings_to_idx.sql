-- Embeddings quantised to 8x8 images, written as train (first 80% of ids) and test IDX pairs.
WITH n AS (SELECT count(*) AS n FROM embeddings), e AS (
  SELECT CASE WHEN vec_id < 0.8 * n THEN 'train' ELSE 'test' END AS split, vec_id, label,
         list_transform(embedding, lambda v: least(255, greatest(0, floor(v::DOUBLE * 256 + 128)))::INT) AS px
  FROM embeddings, n
  WHERE len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda v: v IS NULL OR NOT isfinite(v)))
    AND label BETWEEN 0 AND 9
), g AS (
  SELECT split, count(vec_id) AS cnt,
         string_agg(list_aggregate(list_transform(px, lambda b: lpad(printf('%X', b), 2, '0')), 'string_agg', ''), '' ORDER BY vec_id) AS img_hex,
         string_agg(lpad(printf('%X', label), 2, '0'), '' ORDER BY vec_id) AS lab_hex
  FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN e USING (split) GROUP BY split
)
SELECT split, 'images' AS kind, cnt AS n, (16 + cnt * 64)::BIGINT AS length,
  md5(unhex('00000803' || lpad(printf('%X', cnt), 8, '0') || '0000000800000008' || coalesce(img_hex, ''))) AS content_md5
FROM g
UNION ALL
SELECT split, 'labels' AS kind, cnt AS n, (8 + cnt)::BIGINT AS length,
  md5(unhex('00000801' || lpad(printf('%X', cnt), 8, '0') || coalesce(lab_hex, ''))) AS content_md5
FROM g
