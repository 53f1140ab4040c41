SELECT image_id, ingested_at, v.label_id AS label_id, CAST(v.label AS INTEGER) AS label, v.labelled_at AS labelled_at
FROM (
  SELECT i.image_id, i.ingested_at,
         max({'labelled_at': l.labelled_at, 'label_id': l.label_id, 'label': l.label}) FILTER (WHERE l.label_id IS NOT NULL) AS v
  FROM digit_images i
  LEFT JOIN digit_labels l
    ON l.dataset = i.dataset AND lower(trim(l.split)) = lower(trim(i.split)) AND l.position = i.position
   AND l.labelled_at <= i.ingested_at
  WHERE lower(trim(i.split)) IN ('train', 'test')
  GROUP BY i.image_id, i.ingested_at
)
