-- Keys received more than once.
WITH d AS (
  SELECT *, lower(trim(split)) AS nsplit,
         row_number() OVER (PARTITION BY dataset, lower(trim(split)), position ORDER BY ingested_at DESC, image_id DESC) AS rn
  FROM digit_images
)
SELECT dataset, nsplit AS split, position, count(*) AS n_rows,
  (count(DISTINCT pixels) + max(CASE WHEN pixels IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct_pixels,
  count(DISTINCT concat_ws('|', coalesce(md5(pixels), '-'), coalesce(height::VARCHAR, '-'), coalesce(width::VARCHAR, '-'),
                           coalesce(writer_id::VARCHAR, '-'), coalesce(captured_at::VARCHAR, '-'))) = 1 AS identical,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  max(CASE WHEN rn = 1 THEN image_id END) AS winner_image_id
FROM d GROUP BY dataset, nsplit, position HAVING count(*) >= 2
