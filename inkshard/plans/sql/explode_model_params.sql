-- One row per weight of every valid model; biases have i = -1.
WITH ok AS (
  SELECT model_id, layers, params FROM model_params
  WHERE len(layers) >= 2 AND NOT list_bool_or(list_transform(layers, lambda x: x IS NULL OR x <= 0))
    AND len(params) = list_sum(list_transform(range(1, len(layers)), lambda k: layers[k]::BIGINT * layers[k + 1] + layers[k + 1]))
    AND len(list_filter(params, lambda v: isnan(v) OR isinf(v))) = 0
), lay AS (
  SELECT model_id, params, l AS layer, layers[l] AS fan_in, layers[l + 1] AS fan_out,
    coalesce(list_sum(list_transform(range(1, l), lambda k: layers[k]::BIGINT * layers[k + 1] + layers[k + 1])), 0)::BIGINT AS off
  FROM ok, range(1, len(layers)) t(l)
)
SELECT model_id, layer::INT AS layer,
  CASE WHEN k < fan_in * fan_out THEN (k // fan_out)::INT ELSE -1 END AS i,
  CASE WHEN k < fan_in * fan_out THEN (k % fan_out)::INT ELSE (k - fan_in * fan_out)::INT END AS j,
  params[off + k + 1] AS w
FROM lay, range(fan_in * fan_out + fan_out) t(k)
