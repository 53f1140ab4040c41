SELECT l.label_id, l.dataset, l.labelled_at, count(i.image_id) AS in_transit,
       CAST(epoch_us(l.labelled_at) - epoch_us(min(i.captured_at)) AS DOUBLE) / 1e6 AS oldest_seconds
FROM (SELECT DISTINCT label_id, dataset, labelled_at FROM digit_labels) l
LEFT JOIN digit_images i
  ON i.dataset = l.dataset AND i.captured_at <= l.labelled_at AND l.labelled_at < i.ingested_at
GROUP BY l.label_id, l.dataset, l.labelled_at
