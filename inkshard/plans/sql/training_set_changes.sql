-- Labelled captures that differ between July and October 2026.
WITH t(moment) AS (VALUES (TIMESTAMPTZ '2026-07-01 00:00:00+00'), (TIMESTAMPTZ '2026-10-01 00:00:00+00')
), clean AS (
  SELECT moment, dataset, lower(trim(split)) AS split, position, image_id, height, width, pixels
  FROM digit_images, t
  WHERE ingested_at < moment AND lower(trim(split)) IN ('train', 'test') AND height > 0 AND width > 0
    AND pixels IS NOT NULL AND octet_length(pixels) = height * width
  QUALIFY row_number() OVER (PARTITION BY moment, dataset, lower(trim(split)), position ORDER BY ingested_at DESC, image_id DESC) = 1
), cur AS (
  SELECT moment, dataset, lower(trim(split)) AS split, position, label
  FROM digit_labels, t WHERE labelled_at < moment AND lower(trim(split)) IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY moment, dataset, lower(trim(split)), position ORDER BY labelled_at DESC, label_id DESC) = 1
), pairs AS (
  SELECT * FROM clean JOIN cur USING (moment, dataset, split, position) WHERE label BETWEEN 0 AND 9
), a AS (SELECT * FROM pairs WHERE moment = (SELECT min(moment) FROM t)
), b AS (SELECT * FROM pairs WHERE moment = (SELECT max(moment) FROM t))
SELECT dataset, split, position,
  CASE WHEN a.moment IS NULL THEN 'insert' WHEN b.moment IS NULL THEN 'delete' ELSE 'update' END AS change,
  coalesce(b.image_id, a.image_id) AS image_id, a.label AS old_label, b.label AS new_label,
  CASE WHEN a.moment IS NOT NULL AND b.moment IS NOT NULL
    THEN (a.height, a.width, a.pixels) IS DISTINCT FROM (b.height, b.width, b.pixels) END AS image_changed
FROM a FULL JOIN b USING (dataset, split, position)
WHERE a.moment IS NULL OR b.moment IS NULL OR (a.height, a.width, a.pixels, a.label) IS DISTINCT FROM (b.height, b.width, b.pixels, b.label)
