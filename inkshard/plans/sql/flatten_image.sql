-- Flattening the reshaped matrix gives the features back.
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
SELECT dataset, split, position, list_transform(range(octet_length(pixels)), lambda i: ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INT / 255.0::DOUBLE) AS features FROM clean
