-- Capture rows that cannot become samples, with the first failing check.
SELECT * FROM (
  SELECT image_id, dataset, position,
    CASE WHEN lower(trim(split)) NOT IN ('train', 'test') THEN 'bad_split'
         WHEN height IS NULL OR width IS NULL OR height <= 0 OR width <= 0 THEN 'missing_size'
         WHEN pixels IS NULL THEN 'null_pixels'
         WHEN octet_length(pixels) <> height * width THEN 'wrong_length' END AS reason,
    (height * width)::INT AS expected_length, octet_length(pixels)::INT AS actual_length
  FROM digit_images
) WHERE reason IS NOT NULL
