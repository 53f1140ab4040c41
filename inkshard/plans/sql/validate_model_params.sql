-- Parameter counts and finiteness of every stored model.
WITH m AS (
  SELECT model_id, name, layers, params,
    CASE WHEN len(layers) < 2 OR list_bool_or(list_transform(layers, lambda x: x IS NULL OR x <= 0)) THEN NULL
         ELSE list_sum(list_transform(range(1, len(layers)), lambda k: layers[k]::BIGINT * layers[k + 1] + layers[k + 1]))
    END AS expected_length
  FROM model_params
)
SELECT model_id, name, expected_length::BIGINT AS expected_length, len(params)::BIGINT AS actual_length,
  len(list_filter(params, lambda v: isnan(v) OR isinf(v)))::BIGINT AS non_finite,
  CASE WHEN expected_length IS NULL THEN 'bad_layers'
       WHEN len(params) <> expected_length THEN 'wrong_length'
       WHEN len(list_filter(params, lambda v: isnan(v) OR isinf(v))) > 0 THEN 'non_finite'
       ELSE 'ok' END AS status
FROM m
