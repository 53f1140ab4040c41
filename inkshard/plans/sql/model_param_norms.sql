-- Per valid model and layer: norms and largest absolute weight.
WITH ok AS (
  SELECT model_id, layers, params FROM model_params
  WHERE len(layers) >= 2 AND NOT list_bool_or(list_transform(layers, lambda x: x IS NULL OR x <= 0))
    AND len(params) = list_sum(list_transform(range(1, len(layers)), lambda k: layers[k]::BIGINT * layers[k + 1] + layers[k + 1]))
    AND len(list_filter(params, lambda v: isnan(v) OR isinf(v))) = 0
), lay AS (
  SELECT model_id, params, l AS layer, layers[l] AS fan_in, layers[l + 1] AS fan_out,
    coalesce(list_sum(list_transform(range(1, l), lambda k: layers[k]::BIGINT * layers[k + 1] + layers[k + 1])), 0)::BIGINT AS off
  FROM ok, range(1, len(layers)) t(l)
), v AS (
  SELECT model_id, layer, fan_in, fan_out, k < fan_in * fan_out AS is_kernel, params[off + k + 1] AS w
  FROM lay, range(fan_in * fan_out + fan_out) t(k)
)
SELECT model_id, layer::INT AS layer, fan_in::INT AS fan_in, fan_out::INT AS fan_out,
  sqrt(sum(w * w) FILTER (WHERE is_kernel)) AS kernel_norm,
  sqrt(sum(w * w) FILTER (WHERE NOT is_kernel)) AS bias_norm,
  max(abs(w)) AS max_abs
FROM v GROUP BY model_id, layer, fan_in, fan_out
