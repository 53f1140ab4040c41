-- Exact nearest-rank delay percentiles per dataset.
WITH d AS (
  SELECT dataset, (epoch_us(ingested_at) - epoch_us(captured_at)) / 1e6 AS delay FROM digit_images
), r AS (
  SELECT dataset, delay, row_number() OVER (PARTITION BY dataset ORDER BY delay) AS rk,
         count(*) OVER (PARTITION BY dataset) AS n FROM d
)
SELECT dataset, max(n) AS arrivals,
  max(delay) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS p50,
  max(delay) FILTER (WHERE rk = greatest(1, ceil(0.95 * n))) AS p95,
  max(delay) FILTER (WHERE rk = greatest(1, ceil(0.99 * n))) AS p99,
  max(delay) AS max_delay,
  avg(CASE WHEN delay >= 86400 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM r GROUP BY dataset
