-- Groups of clean captures with identical bytes.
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
)
SELECT md5(pixels) AS pixels_md5, height, width, count(*) AS members, list_sort(list(DISTINCT dataset)) AS datasets,
       pixels = unhex(repeat('00', octet_length(pixels)::INT)) AS blank
FROM clean GROUP BY height, width, pixels HAVING count(*) >= 2
