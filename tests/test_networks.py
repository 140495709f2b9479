"""Gradient checks and known values of the network kernels."""

import numpy as np
import pytest

from furrow.operators import networks as N

SPECS = [
    ({"cells": [("lstm", 3)], "readout": "last", "n_out": 1, "in_features": 1}, {}),
    ({"cells": [("lstm", 3), ("lstm", 2)], "readout": "last", "dense": [(4, "relu")], "n_out": 2,
      "in_features": 2, "l2": 0.1}, {}),
    ({"cells": [("gru", 3), ("gru", 2)], "readout": "concat", "n_out": 1, "in_features": 2}, {}),
    ({"cells": [("gru", 3)], "readout": "last", "dense": [(3, "tanh")], "n_out": 1, "in_features": 1,
      "in_keep": 0.7, "cell_keep": 0.6, "dense_keep": 0.8, "l2": 0.2}, {}),
    ({"cells": [("ln_lstm", 4), ("ln_lstm", 3)], "readout": "last", "dense": [(3, "relu")], "n_out": 3,
      "in_features": 1, "cell_keep": 0.5, "dense_keep": 0.5}, {}),
    ({"cells": [("phased", 3)], "readout": "last", "n_out": 1, "in_features": 1, "period_range": (1, 5)},
     {"times": True}),
    ({"cells": [("gru", 3)], "readout": "last", "n_out": 2, "in_features": 2}, {"lengths": [5, 2, 0, 3]}),
    ({"cells": [("lstm", 3)], "readout": "sequence", "n_out": 2, "in_features": 2},
     {"lengths": [5, 2, 1, 3], "seq": True}),
    ({"cells": [], "readout": "flat", "dense": [(4, "relu"), (3, "relu")], "n_out": 1, "in_features": 1}, {"T": 1}),
]


@pytest.mark.parametrize("spec,opts", SPECS)
def test_gradients_match_finite_differences(spec, opts):
    T, B = opts.get("T", 5), 4
    p = N.init_params(spec, 1)
    rng = np.random.default_rng(3)
    # Zero biases would put units whose inputs are all dropped on the bend of the ReLU.
    for name in p:
        if N.trainable(name):
            p[name] = p[name] + rng.uniform(0.01, 0.1, p[name].shape)
    X = rng.normal(size=(B, T, spec["in_features"]))
    y = rng.normal(size=(B, T, spec["n_out"]) if opts.get("seq") else (B, spec["n_out"]))
    times = rng.uniform(-5, 5, size=(B, T)) if opts.get("times") else None
    lengths = np.array(opts["lengths"]) if "lengths" in opts else None

    def loss(pp):
        pred, cache = N.forward(pp, spec, X, times=times, lengths=lengths, train=True, rng=np.random.default_rng(7))
        value, d = N.mse_and_grad(pred, y)
        return value + N.penalty(pp, spec), cache, d

    _, cache, d = loss(p)
    g = N.backward(p, spec, cache, d)
    for name in p:
        if not N.trainable(name):
            continue
        for idx in list(np.ndindex(p[name].shape))[:5]:
            q = {k: v.copy() for k, v in p.items()}
            q[name][idx] += 1e-6
            up = loss(q)[0]
            q[name][idx] -= 2e-6
            down = loss(q)[0]
            num = (up - down) / 2e-6
            assert abs(num - g[name][idx]) <= 1e-5 * max(1.0, abs(num)), name


def test_one_unit_lstm_known_values():
    spec = {"cells": [("lstm", 1)], "readout": "last", "n_out": 1, "in_features": 1}
    p = N.init_params(spec)
    p["lstm_0/kernel"][:] = 0.5
    p["lstm_0/bias"][:] = 0.0
    h = []
    for steps in ([[1.0]], [[1.0], [2.0]]):
        _, cache = N.forward(p, spec, np.array([steps]))
        h.append(float(cache["readout_in"][0, 0]))
    assert h == pytest.approx([0.174269719, 0.517224863], abs=1e-9)


def test_padding_beyond_length_changes_nothing():
    spec = {"cells": [("gru", 4)], "readout": "last", "n_out": 2, "in_features": 2}
    p = N.init_params(spec, 5)
    X = np.random.default_rng(0).normal(size=(3, 6, 2))
    lengths = np.array([6, 3, 1])
    a, _ = N.forward(p, spec, X, lengths=lengths)
    X2 = X.copy()
    X2[1, 3:] = 99.0
    X2[2, 1:] = -7.0
    b, _ = N.forward(p, spec, X2, lengths=lengths)
    assert np.allclose(a, b)


def test_scoring_is_free_of_dropout():
    spec = {"cells": [("gru", 4)], "readout": "last", "dense": [(3, "tanh")], "n_out": 1, "in_features": 1,
            "in_keep": 0.5, "cell_keep": 0.5, "dense_keep": 0.5}
    p = N.init_params(spec, 2)
    X = np.random.default_rng(1).normal(size=(5, 4, 1))
    a, _ = N.forward(p, spec, X, rng=np.random.default_rng(1))
    b, _ = N.forward(p, spec, X, rng=np.random.default_rng(2))
    assert np.array_equal(a, b)


def test_phased_gate_shape():
    k = N.time_gate(np.array([0.0, 0.025, 0.05, 0.075, 0.5]), np.array([1.0]), np.array([0.0]))
    assert k[:, 0] == pytest.approx([0.0, 0.5, 1.0, 0.5, 0.0005])


def test_plain_lstm_path_equals_general_path():
    spec = {"cells": [("lstm", 4)], "readout": "last", "n_out": 1, "in_features": 3}
    p = N.init_params(spec, 5)
    rng = np.random.default_rng(11)
    X = rng.normal(size=(6, 7, 3))
    d_out = rng.normal(size=(6, 7, 4))
    d_final = rng.normal(size=(6, 4))
    out_a, h_a, cache_a = N._plain_lstm_forward(p, "lstm_0", 4, X)
    out_b, h_b, cache_b = N._lstm_forward(p, "lstm_0", "lstm", 4, X, None, None)
    np.testing.assert_allclose(out_a, out_b, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(h_a, h_b, rtol=1e-12, atol=1e-12)
    g_a, g_b = {}, {}
    dx_a = N._plain_lstm_backward(p, "lstm_0", 4, 3, cache_a, d_out, d_final, g_a)
    dx_b = N._lstm_backward(p, "lstm_0", "lstm", 4, 3, cache_b, d_out, d_final, g_b)
    np.testing.assert_allclose(dx_a, dx_b, rtol=1e-10, atol=1e-12)
    for name in g_b:
        np.testing.assert_allclose(g_a[name], g_b[name], rtol=1e-10, atol=1e-12)


def test_plain_gru_path_equals_general_path():
    spec = {"cells": [("gru", 4)], "readout": "last", "n_out": 1, "in_features": 3}
    p = N.init_params(spec, 6)
    rng = np.random.default_rng(12)
    X = rng.normal(size=(6, 7, 3))
    d_out = rng.normal(size=(6, 7, 4))
    d_final = rng.normal(size=(6, 4))
    out_a, h_a, cache_a = N._plain_gru_forward(p, "gru_0", 4, X)
    out_b, h_b, cache_b = N._gru_forward(p, "gru_0", 4, X, None)
    np.testing.assert_allclose(out_a, out_b, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(h_a, h_b, rtol=1e-12, atol=1e-12)
    g_a, g_b = {}, {}
    dx_a = N._plain_gru_backward(p, "gru_0", 4, 3, cache_a, d_out, d_final, g_a)
    dx_b = N._gru_backward(p, "gru_0", 4, 3, cache_b, d_out, d_final, g_b)
    np.testing.assert_allclose(dx_a, dx_b, rtol=1e-10, atol=1e-12)
    for name in g_b:
        np.testing.assert_allclose(g_a[name], g_b[name], rtol=1e-10, atol=1e-12)


@pytest.mark.parametrize("kind", ["ln_lstm", "phased"])
def test_plain_path_equals_general_path_for_other_lstms(kind):
    p = N.init_params({"cells": [(kind, 4)], "readout": "last", "n_out": 1, "in_features": 3}, 5)
    rng = np.random.default_rng(13)
    p = {k: v + rng.uniform(0.01, 0.1, v.shape) for k, v in p.items()}
    X, times = rng.normal(size=(6, 7, 3)), rng.uniform(-50, 0, size=(6, 7))
    d_out, d_final = rng.normal(size=(6, 7, 4)), rng.normal(size=(6, 4))
    out_a, h_a, cache_a = N._plain_lstm_forward(p, f"{kind}_0", 4, X, kind, times)
    out_b, h_b, cache_b = N._lstm_forward(p, f"{kind}_0", kind, 4, X, times, None)
    np.testing.assert_allclose(out_a, out_b, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(h_a, h_b, rtol=1e-12, atol=1e-12)
    g_a, g_b = {}, {}
    dx_a = N._plain_lstm_backward(p, f"{kind}_0", 4, 3, cache_a, d_out, d_final, g_a)
    dx_b = N._lstm_backward(p, f"{kind}_0", kind, 4, 3, cache_b, d_out, d_final, g_b)
    np.testing.assert_allclose(dx_a, dx_b, rtol=1e-9, atol=1e-12)
    assert g_a.keys() == g_b.keys()
    for name in g_b:
        np.testing.assert_allclose(g_a[name], g_b[name], rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("spec,opts", [c for c in SPECS if "lengths" not in c[1]])
def test_models_fitted_at_once_equal_each_alone(spec, opts):
    rng = np.random.default_rng(4)
    each = [N.init_params(spec, k) for k in range(3)]
    X = rng.normal(size=(3, 5, opts.get("T", 6), spec["in_features"]))
    times = rng.uniform(-5, 5, size=X.shape[:3]) if opts.get("times") else None
    dy = rng.normal(size=(3, 5, spec["n_out"]))
    joined = {k: np.stack([p[k] for p in each]) for k in each[0]}
    pred, cache = N.forward(joined, spec, X, times=times, train=True, rng=[np.random.default_rng(k) for k in range(3)])
    g = N.backward(joined, spec, cache, dy)
    for k, p in enumerate(each):
        one, cache = N.forward(p, spec, X[k], times=None if times is None else times[k], train=True, rng=np.random.default_rng(k))
        np.testing.assert_allclose(pred[k], one, rtol=1e-10, atol=1e-12)
        for name, slope in N.backward(p, spec, cache, dy[k]).items():
            np.testing.assert_allclose(g[name][k], slope, rtol=1e-9, atol=1e-12)


def test_time_gate_opens_and_closes_once_a_period():
    rng = np.random.default_rng(4)
    times, period, shift = rng.uniform(-5000, 5000, (3, 400)), rng.uniform(0.5, 200, (3, 6)), rng.uniform(0, 100, (3, 6))
    got = N.time_gate(times, period, shift)
    for m, i, u in np.ndindex(got.shape):
        phase = (times[m, i] - shift[m, u]) % period[m, u] / period[m, u]
        want = 20 * phase if phase < 0.05 else 2 - 20 * phase if phase < 0.1 else 0.001 * phase
        assert abs(got[m, i, u] - want) < 1e-9
