"""The network arithmetic against a hand-worked example and the portable hash."""

from __future__ import annotations

import numpy as np

from inkshard.functions import mlp

HAND = np.array([0.1, -0.2, 0.3, 0.4, 0.0, 0.0, 0.5, -0.5, -0.25, 0.25, 0.0, 0.0])


def test_hash_matches_md5_rule():
    assert mlp.hashed_value("42:w:1:0:0") == 525548402


def test_forward_loss_and_gradients():
    wb = mlp.unpack(HAND, [2, 2, 2])
    acts = mlp.forward(np.array([[1.0, 0.0]]), wb)
    np.testing.assert_allclose(acts[1], [[0.524979187, 0.450166003]], atol=1e-8)
    np.testing.assert_allclose(acts[2], [[0.574417138, 0.425582862]], atol=1e-8)
    np.testing.assert_allclose(mlp.row_losses(acts[2], np.array([0])), [0.554399425], atol=1e-8)
    g = mlp.gradients(acts, wb, np.array([0]), 2)
    np.testing.assert_allclose(g[:4], [-0.106130169, 0.052669406, 0, 0], atol=1e-8)
    np.testing.assert_allclose(g[6:10], [-0.223422145, 0.223422145, -0.191582936, 0.191582936], atol=1e-8)
    np.testing.assert_allclose(g[10:], [-0.425582862, 0.425582862], atol=1e-8)


def test_one_adam_step():
    trainer = mlp.EpochTrainer(HAND, [2, 2, 2], 0.001, 32)
    trainer.feed(np.array([[1.0, 0.0]]), np.array([0]))
    n, loss, acc, params = trainer.finish()
    assert n == 1 and acc == 1.0
    np.testing.assert_allclose(params[:4], [0.10099997, -0.20099994, 0.3, 0.4], atol=1e-8)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = [5, 4, 3]
    params = rng.normal(size=mlp.num_params(layers))
    x = rng.random((6, 5))
    y = np.array([0, 1, 2, 1, 0, 2])

    def loss(p):
        p_out = mlp.forward(x, mlp.unpack(p, layers))[-1]
        return float(-np.log(p_out[np.arange(6), y]).mean())

    g = mlp.gradients(mlp.forward(x, mlp.unpack(params, layers)), mlp.unpack(params, layers), y, 3)
    eps = 1e-6
    for k in range(0, params.size, 7):
        e = np.zeros_like(params)
        e[k] = eps
        assert abs((loss(params + e) - loss(params - e)) / (2 * eps) - g[k]) < 1e-6


def test_batches_do_not_depend_on_arrow_batch_size():
    rng = np.random.default_rng(1)
    layers = [6, 5, 3]
    start = mlp.init_params(layers, 7)
    x = rng.random((70, 6))
    y = rng.integers(0, 3, 70)
    whole = mlp.EpochTrainer(start, layers, 0.01, 32)
    whole.feed(x, y)
    pieces = mlp.EpochTrainer(start, layers, 0.01, 32)
    for lo in range(0, 70, 9):
        pieces.feed(x[lo:lo + 9], y[lo:lo + 9])
    a, b = whole.finish(), pieces.finish()
    assert a[0] == b[0] == 70
    np.testing.assert_allclose(a[3], b[3], rtol=0, atol=1e-12)


def test_init_layout_and_zero_biases():
    p = mlp.init_params([3, 2, 2], 42)
    assert p.size == mlp.num_params([3, 2, 2]) == 3 * 2 + 2 + 2 * 2 + 2
    wb = mlp.unpack(p, [3, 2, 2])
    assert not wb[0][1].any() and not wb[1][1].any()
    limit = np.sqrt(6 / 5)
    first = (2 * mlp.hashed_value("42:w:1:0:0") / 2**32 - 1) * limit
    assert abs(wb[0][0][0, 0] - first) < 1e-15


def test_spark_initialisation_equals_numpy(spark):
    from inkshard.operators.models import init_params

    row = init_params(spark, [6, 5, 3], 42).first()
    assert row["layers"] == [6, 5, 3]
    np.testing.assert_array_equal(np.asarray(row["params"]), mlp.init_params([6, 5, 3], 42))
