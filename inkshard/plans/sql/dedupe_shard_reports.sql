-- The trainer result that counts per run, round and shard.
WITH d AS (SELECT DISTINCT * FROM shard_reports), w AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, round, shard ORDER BY reported_at, attempt) AS rn
  FROM d WHERE params IS NOT NULL
), a AS (SELECT run_id, round, shard, count(DISTINCT attempt)::INT AS attempts FROM d GROUP BY ALL)
SELECT w.run_id, w.round, w.shard, w.attempt, a.attempts, w.n, w.train_loss, w.train_accuracy,
       w.params::DOUBLE[] AS params, w.reported_at
FROM w JOIN a USING (run_id, round, shard) WHERE rn = 1
