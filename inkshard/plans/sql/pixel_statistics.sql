-- Pixel intensity statistics per dataset and split over clean captures.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dataset, lower(trim(split)) AS split, position, image_id, height, width, pixels, writer_id,
           captured_at, ingested_at,
           row_number() OVER (PARTITION BY dataset, lower(trim(split)), position
                              ORDER BY ingested_at DESC, image_id DESC) AS rn
    FROM digit_images
    WHERE lower(trim(split)) IN ('train', 'test') AND height > 0 AND width > 0
      AND pixels IS NOT NULL AND octet_length(pixels) = height * width
  ) WHERE rn = 1
), b AS (
  SELECT dataset, split, image_id, ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INT AS v
  FROM clean, range(octet_length(pixels)) t(i)
), per AS (
  SELECT dataset, split, image_id, avg(v) / 255.0 AS ink, bool_and(v = 0) AS blank FROM b GROUP BY ALL
), tot AS (
  SELECT dataset, split, avg(v) / 255.0 AS mean, stddev_pop(v) / 255.0 AS stddev,
         avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS zero_share FROM b GROUP BY ALL
)
SELECT t.dataset, t.split, count(*) AS images, t.mean, t.stddev, t.zero_share,
       count(*) FILTER (WHERE p.blank) AS blank_images, avg(p.ink) AS mean_ink
FROM tot t JOIN per p USING (dataset, split) GROUP BY t.dataset, t.split, t.mean, t.stddev, t.zero_share
