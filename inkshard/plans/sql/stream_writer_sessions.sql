-- Runs of a writer's captures with pauses of less than an hour, without very late rows.
WITH r AS (
  SELECT writer_id, captured_at, {'d': dataset, 's': lower(trim(split)), 'p': position} AS capture,
         epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY writer_id ORDER BY captured_at) AS pause
  FROM digit_images
  WHERE writer_id IS NOT NULL AND epoch_us(ingested_at) - epoch_us(captured_at) <= 60 * 86400 * 1000000::BIGINT
), s AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause >= 3600 * 1000000::BIGINT)
    OVER (PARTITION BY writer_id ORDER BY captured_at RANGE UNBOUNDED PRECEDING) AS session
  FROM r
)
SELECT writer_id, min(captured_at) AS session_start, max(captured_at) AS session_end, count(DISTINCT capture) AS captures
FROM s GROUP BY writer_id, session
