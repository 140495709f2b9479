"""NumPy kernels of the small networks fitted and scored by the jobs.

These run inside Spark tasks on one Arrow batch or one training shard at a
time. A model is a ``spec`` (plain dict) plus a dict of named arrays:

* ``cells``: recurrent layers bottom to top, each ``(kind, units)`` with kind
  ``lstm`` (gates i, g, f, o; forget offset 1), ``ln_lstm`` (each gate and the
  new cell state layer-normalised, Ba et al. 2016), ``phased`` (an LSTM whose
  updates pass through a periodic time gate, Neil et al. 2016) or ``gru``
  (Cho et al. 2014; reset and update gates, then candidate).
* ``readout``: ``last`` (top layer's final output), ``concat`` (final outputs
  of all layers joined), ``sequence`` (one shared projection per step) or
  ``flat`` (no recurrent layer: the inputs feed the dense layers directly).
* ``dense``: hidden layers ``(units, activation)`` with relu, tanh or linear.
* ``n_out``: width of the linear output layer.
* ``in_keep``, ``cell_keep``, ``dense_keep``: dropout keep probabilities used
  only while training; survivors are scaled by 1 / keep. ``cell_keep`` drops
  what a GRU or layer-normalised LSTM hands to the next layer, not its state.
* ``l2``: penalty ``l2 * sum(w^2) / 2`` on the hidden dense kernels.

Models of one form can be fitted at once: with a leading axis on all parameters
and on the inputs, ``forward`` and ``backward`` treat each of them apart, given
full-length sequences and a list of random generators.

Kernels of recurrent cells take the step input rows first, then the state
rows; every parameter is row-major when flattened.
"""

from __future__ import annotations

import numpy as np

LEAK = 0.001
RATIO_ON = 0.1
EPS_LN = 1e-6


def sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _glorot(rng, fan_in, fan_out):
    lim = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-lim, lim, size=(fan_in, fan_out))


def init_params(spec: dict, seed: int = 0) -> dict:
    rng = np.random.default_rng(seed)
    p = {}
    d = spec["in_features"]
    for li, (kind, u) in enumerate(spec["cells"]):
        pre = f"{kind}_{li}"
        if kind == "gru":
            p[f"{pre}/gates/kernel"] = _glorot(rng, d + u, 2 * u)
            p[f"{pre}/gates/bias"] = np.ones(2 * u)
            p[f"{pre}/candidate/kernel"] = _glorot(rng, d + u, u)
            p[f"{pre}/candidate/bias"] = np.zeros(u)
        else:
            p[f"{pre}/kernel"] = _glorot(rng, d + u, 4 * u)
            if kind == "ln_lstm":
                p[f"{pre}/gate_gain"] = np.ones(4 * u)
                p[f"{pre}/gate_shift"] = np.zeros(4 * u)
                p[f"{pre}/state_gain"] = np.ones(u)
                p[f"{pre}/state_shift"] = np.zeros(u)
            else:
                p[f"{pre}/bias"] = np.zeros(4 * u)
            if kind == "phased":
                lo, hi = spec.get("period_range", (1.0, 100.0))
                period = np.exp(rng.uniform(np.log(lo), np.log(hi), size=u))
                p[f"{pre}/period"] = period
                p[f"{pre}/shift"] = rng.uniform(0.0, 1.0, size=u) * period
        d = u
    if spec["readout"] == "concat":
        d = sum(u for _, u in spec["cells"])
    if spec["readout"] == "flat":
        d = spec["in_features"] * spec.get("steps", 1)
    for j, (u, _act) in enumerate(spec.get("dense", [])):
        p[f"dense_{j}/kernel"] = _glorot(rng, d, u)
        p[f"dense_{j}/bias"] = np.zeros(u)
        d = u
    p["output/kernel"] = _glorot(rng, d, spec["n_out"])
    p["output/bias"] = np.zeros(spec["n_out"])
    return p


def trainable(name: str) -> bool:
    return not (name.endswith("/period") or name.endswith("/shift"))


def _mask(rng, like, keep, train):
    """Dropout factors for an array, in its own precision and memory layout;
    a list of generators draws for one model each."""
    if not train or keep >= 1.0:
        return None
    models = isinstance(rng, list)
    one = like[0] if models else like
    axes = np.argsort([-abs(n) for n in one.strides], kind="stable")
    drawn = np.empty([*like.shape[:1] * models, *(one.shape[a] for a in axes)], like.dtype)
    for r, into in zip(rng, drawn) if models else [(rng, drawn)]:
        r.random(out=into, dtype=like.dtype)
    back = np.argsort(axes)
    return ((drawn < keep) / like.dtype.type(keep)).transpose([0, *(back + 1)] if models else back)


def _ln(z, gain, shift):
    """Layer normalisation over the last axis."""
    mu = z.mean(axis=-1, keepdims=True)
    zc = z - mu
    inv = 1.0 / np.sqrt((zc * zc).mean(axis=-1, keepdims=True) + EPS_LN)
    zh = zc * inv
    return zh * gain + shift, (zh, inv)


def _ln_back(dy, gain, cache):
    zh, inv = cache
    dzh = dy * gain
    dz = inv * (dzh - dzh.mean(axis=-1, keepdims=True) - zh * (dzh * zh).mean(axis=-1, keepdims=True))
    return dz, (dy * zh).sum(axis=0), dy.sum(axis=0)


def time_gate(times, period, shift):
    """Openness of the phased gate at each time, per unit."""
    phase = times[..., None] - shift[..., None, :]
    phase /= period[..., None, :]
    phase -= np.floor(phase)
    gate = LEAK * phase
    # Few gates are open at a time, so only those are worked out.
    on = phase < RATIO_ON
    up = phase[on] * (2.0 / RATIO_ON)
    gate[on] = np.minimum(up, 2.0 - up)
    return gate


def _sigmoid_of_negated(z):
    """sigmoid(-z) in place: one exponential takes less than half a tanh's time."""
    np.exp(z, out=z)
    z += 1.0
    np.reciprocal(z, out=z)


def _tanh(z, out):
    """tanh(z) = 2 sigmoid(2z) - 1."""
    np.multiply(z, -2.0, out=out)
    _sigmoid_of_negated(out)
    out *= 2.0
    out -= 1.0


#: Gates of the plain LSTM in memory: the tanh gate first, so that the three sigmoid gates lie together.
_GATES = [1, 0, 2, 3]


def _time_first(X):
    """(..., batch, time, units) as (time, ..., units, batch)."""
    return np.moveaxis(X, -2, 0).swapaxes(-1, -2)


def _batch_first(H):
    return np.moveaxis(H.swapaxes(-1, -2), 0, -2)


def _steps_with_states(X, u):
    """(T + 1, ..., D + 1 + u, B): every step's inputs, a one that takes the
    bias, and the state before the step, so that one product gives all gates."""
    *models, B, T, D = X.shape
    A = np.empty((T + 1, *models, D + 1 + u, B), X.dtype)
    A[:T, ..., :D, :] = _time_first(X)
    A[..., D, :] = 1.0
    A[0, ..., D + 1:, :] = 0.0
    return A


def _kernel_slopes(dZ, A):
    """Gradient of the kernel that made ``dZ`` from the steps ``A``."""
    return np.matmul(dZ, A[:len(dZ)].swapaxes(-1, -2)).sum(axis=0)


def _unit_scale(z, square):
    """Divide centred values by their deviation over the units, in place."""
    np.multiply(z, z, out=square)
    inv = np.add.reduce(square, axis=-2, keepdims=True)
    inv /= z.shape[-2]
    inv += EPS_LN
    np.sqrt(inv, out=inv)
    np.reciprocal(inv, out=inv)
    z *= inv
    return inv


def _unit_scale_back(d, zh, inv):
    """Gradient before ``_unit_scale``, short of its mean over the units."""
    along = np.add.reduce(d * zh, axis=-2, keepdims=True)
    along /= zh.shape[-2]
    d -= zh * along
    d *= inv


def _gate_rows(p, pre, u, dtype):
    """The kernel as (..., 4, u, inputs and states), in the order of ``_GATES``."""
    W = p[f"{pre}/kernel"].swapaxes(-1, -2)
    return W.reshape(*W.shape[:-2], 4, u, -1)[..., _GATES, :, :].astype(dtype)


def _per_gate(v, u):
    return v.reshape(*v.shape[:-1], 4, u)[..., _GATES, :]


def _plain_lstm_forward(p, pre, u, X, kind="lstm", times=None):
    """LSTMs over full-length sequences with the fewest array operations per
    step. Arrays are time-major with the batch last, so each gate is one
    contiguous block; what the backward pass needs is kept."""
    *models, B, T, D = X.shape
    dtype, ln = X.dtype, kind == "ln_lstm"
    A = _steps_with_states(X, u)
    W = _gate_rows(p, pre, u, dtype)
    sign = np.array([-2.0, -1.0, -1.0, -1.0], dtype)[:, None, None]  # all gates start as sigmoids of negated values
    M = np.zeros((*models, 4, u, D + 1 + u), dtype)
    if ln:
        W -= W.mean(axis=-2, keepdims=True)  # centres the gates
        gain, shift = (_per_gate(p[f"{pre}/{n}"], u)[..., None].astype(dtype) for n in ("gate_gain", "gate_shift"))
        shift[..., 2, :, :] += 1.0
        gain *= sign
        shift *= sign
        state_gain, state_shift = (p[f"{pre}/{n}"][..., None].astype(dtype) for n in ("state_gain", "state_shift"))
        ZH, CH = np.empty((T, *models, 4, u, B), dtype), np.empty((T, *models, u, B), dtype)
        scales, square = [], np.empty((*models, 4, u, B), dtype)
    else:
        M[..., D] = _per_gate(p[f"{pre}/bias"], u)
        M[..., 2, :, D] += 1.0
    M[..., :D], M[..., D + 1:] = W[..., :D], W[..., D:]
    if not ln:
        M *= sign
    M = M.reshape(*models, 4 * u, D + 1 + u)
    open_ = None
    if kind == "phased":
        open_ = time_gate(times.reshape(*models, B * T), p[f"{pre}/period"], p[f"{pre}/shift"])
        open_ = np.ascontiguousarray(_time_first(open_.reshape(*models, B, T, u)), dtype)
    S = np.empty((T, *models, 4, u, B), dtype)
    C = np.empty((T + 1, *models, u, B), dtype)
    C[0] = 0.0
    TC = np.empty((T, *models, u, B), dtype)
    part = np.empty((*models, u, B), dtype)
    with np.errstate(over="ignore"):  # an infinite exponential gives a closed gate
        for t in range(T):
            s, c, h = S[t], C[t + 1], A[t + 1, ..., D + 1:, :]
            g, i, f, o = (s[..., k, :, :] for k in range(4))
            if ln:
                z = ZH[t]
                np.matmul(M, A[t], out=z.reshape(*models, 4 * u, B))
                inv = _unit_scale(z, square)
                np.multiply(z, gain, out=s)
                s += shift
            else:
                np.matmul(M, A[t], out=s.reshape(*models, 4 * u, B))
            _sigmoid_of_negated(s)
            g *= 2.0
            g -= 1.0
            np.multiply(f, C[t], out=c)
            np.multiply(g, i, out=part)
            c += part
            if ln:
                np.subtract(c, np.add.reduce(c, axis=-2, keepdims=True) / u, out=CH[t])
                scales.append((inv, _unit_scale(CH[t], part)))
                np.multiply(CH[t], state_gain, out=c)
                c += state_shift
            _tanh(c, TC[t])
            np.multiply(o, TC[t], out=h)
            if open_ is not None:
                for new, old in ((c, C[t]), (h, A[t, ..., D + 1:, :])):
                    new -= old
                    new *= open_[t]
                    new += old
    out = _batch_first(A[1:, ..., D + 1:, :])
    return out, out[..., -1, :], ("plain", A, S, C, TC, open_, (ZH, CH, scales) if ln else None)


def _plain_lstm_backward(p, pre, u, D, cache, d_out, d_final, grads, inputs=True):
    """Gradients of the parameters and, with ``inputs``, of the layer's inputs."""
    _, A, S, C, TC, open_, norm = cache
    T, *models, _, _, B = S.shape
    dtype = S.dtype
    W = _gate_rows(p, pre, u, dtype)
    if norm:
        W -= W.mean(axis=-2, keepdims=True)
        ZH, CH, scales = norm
        gain = _per_gate(p[f"{pre}/gate_gain"], u)[..., None].astype(dtype)
        state_gain = p[f"{pre}/state_gain"][..., None].astype(dtype)
        dY, dS = np.empty_like(S), np.empty_like(CH)
    W = W.reshape(*models, 4 * u, D + u).swapaxes(-1, -2)
    back = np.ascontiguousarray(W[..., D:, :])
    # How the new cell state depends on each gate before its activation, and the output on the output gate.
    slope = S * S
    np.subtract(S[..., 1:, :, :], slope[..., 1:, :, :], out=slope[..., 1:, :, :])
    np.subtract(1.0, slope[..., 0, :, :], out=slope[..., 0, :, :])
    for k, factor in enumerate((S[..., 1, :, :], S[..., 0, :, :], C[:-1], TC)):
        slope[..., k, :, :] *= factor
    through = TC * TC
    np.subtract(1.0, through, out=through)
    through *= S[..., 3, :, :]
    d_out = np.ascontiguousarray(_time_first(d_out)) if d_out is not None else None
    dZ = np.empty_like(S)
    dh = np.array(d_final.swapaxes(-1, -2), dtype, order="C")
    dc = np.zeros_like(dh)
    dcs = np.empty_like(dh)
    for t in range(T - 1, -1, -1):
        if d_out is not None:
            dh += d_out[t]
        if open_ is not None:
            new_h, new_c = dh * open_[t], dc * open_[t]
            kept_h, kept_c = dh - new_h, dc - new_c
            dh, dc = new_h, new_c
        np.multiply(dh, through[t], out=dcs)
        dcs += dc
        dz = dZ[t]
        if norm:
            inv, state_inv = scales[t]
            dS[t] = dcs
            dcs *= state_gain
            _unit_scale_back(dcs, CH[t], state_inv)
            dcs -= np.add.reduce(dcs, axis=-2, keepdims=True) / u
        np.multiply(slope[t, ..., :3, :, :], dcs[..., None, :, :], out=dz[..., :3, :, :])
        np.multiply(slope[t, ..., 3, :, :], dh, out=dz[..., 3, :, :])
        if norm:
            dY[t] = dz
            dz *= gain
            _unit_scale_back(dz, ZH[t], inv)
        np.matmul(back, dz.reshape(*models, 4 * u, B), out=dh)
        np.multiply(dcs, S[t, ..., 2, :, :], out=dc)
        if open_ is not None:
            dh += kept_h
            dc += kept_c
    dZ = dZ.reshape(T, *models, 4 * u, B)
    G = _kernel_slopes(dZ, A).reshape(*models, 4, u, -1)
    if norm:
        G -= G.mean(axis=-2, keepdims=True)
        for name, of_gates in (("gain", np.einsum("t...b,t...b->...", dY, ZH)), ("shift", dY.sum(axis=(0, -1)))):
            grads[f"{pre}/gate_{name}"] = of_gates[..., _GATES, :].reshape(*models, 4 * u)
        grads[f"{pre}/state_gain"] = np.einsum("t...b,t...b->...", dS, CH)
        grads[f"{pre}/state_shift"] = dS.sum(axis=(0, -1))
    G = G[..., _GATES, :, :].reshape(*models, 4 * u, -1)
    grads[f"{pre}/kernel"] = np.concatenate([G[..., :D], G[..., D + 1:]], axis=-1).swapaxes(-1, -2)
    if not norm:
        grads[f"{pre}/bias"] = G[..., D]
    return _batch_first(np.matmul(W[..., :D, :], dZ)) if inputs else None


def _lstm_forward(p, pre, kind, u, X, times, lengths):
    B, T, D = X.shape
    W = p[f"{pre}/kernel"]
    Wx, Wh = W[:D], W[D:]
    # The input part of every step's pre-activation in one product.
    XW = (X.reshape(B * T, D) @ Wx).reshape(B, T, 4 * u)
    bias = None if kind == "ln_lstm" else p[f"{pre}/bias"]
    h = np.zeros((B, u))
    c = np.zeros((B, u))
    out = np.zeros((B, T, u))
    H_prev = np.zeros((B, T, u))
    steps = []
    for t in range(T):
        H_prev[:, t, :] = h
        z = XW[:, t, :] + h @ Wh
        lnc = None
        if kind == "ln_lstm":
            # The four gate blocks are normalised separately, in one pass.
            zb, lnc = _ln(z.reshape(B, 4, u), p[f"{pre}/gate_gain"].reshape(4, u),
                          p[f"{pre}/gate_shift"].reshape(4, u))
            z = zb.reshape(B, 4 * u)
        else:
            z = z + bias
        i = sigmoid(z[:, :u])
        g = np.tanh(z[:, u:2 * u])
        f = sigmoid(z[:, 2 * u:3 * u] + 1.0)
        o = sigmoid(z[:, 3 * u:])
        c_new = f * c + i * g
        sc = None
        if kind == "ln_lstm":
            c_new, sc = _ln(c_new, p[f"{pre}/state_gain"], p[f"{pre}/state_shift"])
        tc = np.tanh(c_new)
        h_new = o * tc
        k_gate = None
        if kind == "phased":
            k_gate = time_gate(times[:, t], p[f"{pre}/period"], p[f"{pre}/shift"])
            c_new = k_gate * c_new + (1 - k_gate) * c
            h_new = k_gate * h_new + (1 - k_gate) * h
        m = None
        if lengths is not None:
            m = (t < lengths).astype(np.float64)[:, None]
            c_new = m * c_new + (1 - m) * c
            h_new = m * h_new + (1 - m) * h
            out[:, t, :] = m * h_new
        else:
            out[:, t, :] = h_new
        steps.append((i, g, f, o, c, tc, k_gate, m, lnc, sc))
        h, c = h_new, c_new
    return out, h, (steps, X, H_prev)


def _lstm_backward(p, pre, kind, u, D, cache, d_out, d_final, grads):
    steps, X, H_prev = cache
    W = p[f"{pre}/kernel"]
    Wx, Wh = W[:D], W[D:]
    B = d_out.shape[0]
    T = len(steps)
    dZ = np.zeros((B, T, 4 * u))
    dh_next = d_final.copy()
    dc_next = np.zeros((B, u))
    if kind == "ln_lstm":
        dgg = np.zeros(4 * u)
        dgs = np.zeros(4 * u)
        dsg = np.zeros(u)
        dss = np.zeros(u)
        gg = p[f"{pre}/gate_gain"]
    for t in range(T - 1, -1, -1):
        i, g, f, o, c_prev, tc, k_gate, m, lnc, sc = steps[t]
        dh = dh_next
        dc = dc_next
        if m is not None:
            dh_new = m * (dh + d_out[:, t, :])
            dc_new_state = m * dc
            dh_carry = (1 - m) * dh
            dc_carry = (1 - m) * dc
        else:
            dh_new = dh + d_out[:, t, :]
            dc_new_state = dc
            dh_carry = 0.0
            dc_carry = 0.0
        if k_gate is not None:
            dh_carry = dh_carry + (1 - k_gate) * dh_new
            dc_carry = dc_carry + (1 - k_gate) * dc_new_state
            dh_new = k_gate * dh_new
            dc_new_state = k_gate * dc_new_state
        do = dh_new * tc
        dcs = dc_new_state + dh_new * o * (1 - tc * tc)
        if kind == "ln_lstm":
            dcs, g1, g2 = _ln_back(dcs, p[f"{pre}/state_gain"], sc)
            dsg += g1
            dss += g2
        dz = np.concatenate([
            dcs * g * i * (1 - i), dcs * i * (1 - g * g), dcs * c_prev * f * (1 - f), do * o * (1 - o)
        ], axis=1)
        if kind == "ln_lstm":
            dzb, a, b = _ln_back(dz.reshape(B, 4, u), gg.reshape(4, u), lnc)
            dz = dzb.reshape(B, 4 * u)
            dgg += a.reshape(-1)
            dgs += b.reshape(-1)
        dZ[:, t, :] = dz
        dh_next = dz @ Wh.T + dh_carry
        dc_next = dcs * f + dc_carry
    flatZ = dZ.reshape(B * T, 4 * u)
    grads[f"{pre}/kernel"] = np.vstack([X.reshape(B * T, D).T @ flatZ, H_prev.reshape(B * T, u).T @ flatZ])
    if kind == "ln_lstm":
        grads[f"{pre}/gate_gain"] = dgg
        grads[f"{pre}/gate_shift"] = dgs
        grads[f"{pre}/state_gain"] = dsg
        grads[f"{pre}/state_shift"] = dss
    else:
        grads[f"{pre}/bias"] = flatZ.sum(axis=0)
    return (flatZ @ Wx.T).reshape(B, T, D)


def _plain_gru_forward(p, pre, u, X):
    """The GRU over full-length sequences, laid out like the plain LSTM."""
    T, D = X.shape[-2:]
    A = _steps_with_states(X, u)
    R = A.copy()  # the same steps with the reset state in place of the state
    Mg, Mc = (np.concatenate([W[..., :D, :], b[..., None, :], W[..., D:, :]], axis=-2).swapaxes(-1, -2).astype(X.dtype, order="C")
              for W, b in ((p[f"{pre}/{n}/kernel"], p[f"{pre}/{n}/bias"]) for n in ("gates", "candidate")))
    Mg *= -1.0  # gates and candidates start as sigmoids of negated values
    Mc *= -2.0
    G = np.empty((T, *Mg.shape[:-1], A.shape[-1]), X.dtype)
    N_ = np.empty((T, *Mc.shape[:-1], A.shape[-1]), X.dtype)
    with np.errstate(over="ignore"):  # an infinite exponential gives a closed gate
        for t in range(T):
            g, n, before, h = G[t], N_[t], A[t, ..., D + 1:, :], A[t + 1, ..., D + 1:, :]
            np.matmul(Mg, A[t], out=g)
            _sigmoid_of_negated(g)
            np.multiply(g[..., :u, :], before, out=R[t, ..., D + 1:, :])
            np.matmul(Mc, R[t], out=n)
            _sigmoid_of_negated(n)
            n *= 2.0
            n -= 1.0
            np.subtract(before, n, out=h)
            h *= g[..., u:, :]
            h += n
    out = _batch_first(A[1:, ..., D + 1:, :])
    return out, out[..., -1, :], ("plain", A, R, G, N_)


def _plain_gru_backward(p, pre, u, D, cache, d_out, d_final, grads, inputs=True):
    """Gradients of the parameters and, with ``inputs``, of the layer's inputs."""
    _, A, R, G, N_ = cache
    dtype = G.dtype
    Wg, Wc = p[f"{pre}/gates/kernel"].astype(dtype), p[f"{pre}/candidate/kernel"].astype(dtype)
    back_g, back_c = np.ascontiguousarray(Wg[..., D:, :]), np.ascontiguousarray(Wc[..., D:, :])
    before = A[:-1, ..., D + 1:, :]
    r, z = G[..., :u, :], G[..., u:, :]
    slope = G - G * G
    slope[..., :u, :] *= before
    slope[..., u:, :] *= before - N_
    slope_n = (1.0 - N_ * N_) * (1.0 - z)
    d_out = np.ascontiguousarray(_time_first(d_out)) if d_out is not None else None
    dZG, dZC = np.empty_like(G), np.empty_like(N_)
    dh = np.array(d_final.swapaxes(-1, -2), dtype, order="C")
    drh, dg = np.empty_like(dh), np.empty_like(dh)
    for t in range(len(G) - 1, -1, -1):
        if d_out is not None:
            dh += d_out[t]
        dzg = dZG[t]
        np.multiply(dh, slope_n[t], out=dZC[t])
        np.matmul(back_c, dZC[t], out=drh)
        np.multiply(drh, slope[t, ..., :u, :], out=dzg[..., :u, :])
        np.multiply(dh, slope[t, ..., u:, :], out=dzg[..., u:, :])
        np.matmul(back_g, dzg, out=dg)
        dh *= z[t]
        drh *= r[t]
        dh += drh
        dh += dg
    for name, dZ, steps in (("gates", dZG, A), ("candidate", dZC, R)):
        K = _kernel_slopes(dZ, steps).swapaxes(-1, -2)
        grads[f"{pre}/{name}/kernel"] = np.concatenate([K[..., :D, :], K[..., D + 1:, :]], axis=-2)
        grads[f"{pre}/{name}/bias"] = K[..., D, :]
    return _batch_first(np.matmul(Wg[..., :D, :], dZG) + np.matmul(Wc[..., :D, :], dZC)) if inputs else None


def _gru_forward(p, pre, u, X, lengths):
    B, T, D = X.shape
    Wg, bg = p[f"{pre}/gates/kernel"], p[f"{pre}/gates/bias"]
    Wc, bc = p[f"{pre}/candidate/kernel"], p[f"{pre}/candidate/bias"]
    flatX = X.reshape(B * T, D)
    XG = (flatX @ Wg[:D]).reshape(B, T, 2 * u) + bg
    XC = (flatX @ Wc[:D]).reshape(B, T, u) + bc
    Wgh, Wch = Wg[D:], Wc[D:]
    h = np.zeros((B, u))
    out = np.zeros((B, T, u))
    H_prev = np.zeros((B, T, u))
    RH = np.zeros((B, T, u))
    steps = []
    for t in range(T):
        H_prev[:, t, :] = h
        zg = sigmoid(XG[:, t, :] + h @ Wgh)
        r, z = zg[:, :u], zg[:, u:]
        rh = r * h
        RH[:, t, :] = rh
        n = np.tanh(XC[:, t, :] + rh @ Wch)
        h_new = z * h + (1 - z) * n
        m = None
        if lengths is not None:
            m = (t < lengths).astype(np.float64)[:, None]
            h_new = m * h_new + (1 - m) * h
            out[:, t, :] = m * h_new
        else:
            out[:, t, :] = h_new
        steps.append((r, z, n, h, m))
        h = h_new
    return out, h, (steps, X, H_prev, RH)


def _gru_backward(p, pre, u, D, cache, d_out, d_final, grads):
    steps, X, H_prev, RH = cache
    Wg, Wc = p[f"{pre}/gates/kernel"], p[f"{pre}/candidate/kernel"]
    Wgh, Wch = Wg[D:], Wc[D:]
    B = d_out.shape[0]
    T = len(steps)
    dZG = np.zeros((B, T, 2 * u))
    dZC = np.zeros((B, T, u))
    dh_next = d_final.copy()
    for t in range(T - 1, -1, -1):
        r, z, n, h_prev, m = steps[t]
        if m is not None:
            dh = m * (dh_next + d_out[:, t, :])
            carry = (1 - m) * dh_next
        else:
            dh = dh_next + d_out[:, t, :]
            carry = 0.0
        dzc = dh * (1 - z) * (1 - n * n)
        drh = dzc @ Wch.T
        dzg = np.concatenate([drh * h_prev * r * (1 - r), dh * (h_prev - n) * z * (1 - z)], axis=1)
        dZC[:, t, :] = dzc
        dZG[:, t, :] = dzg
        dh_next = dh * z + drh * r + dzg @ Wgh.T + carry
    fx = X.reshape(B * T, D)
    fg = dZG.reshape(B * T, 2 * u)
    fc = dZC.reshape(B * T, u)
    grads[f"{pre}/gates/kernel"] = np.vstack([fx.T @ fg, H_prev.reshape(B * T, u).T @ fg])
    grads[f"{pre}/gates/bias"] = fg.sum(axis=0)
    grads[f"{pre}/candidate/kernel"] = np.vstack([fx.T @ fc, RH.reshape(B * T, u).T @ fc])
    grads[f"{pre}/candidate/bias"] = fc.sum(axis=0)
    return (fg @ Wg[:D].T + fc @ Wc[:D].T).reshape(B, T, D)


def _act(a, kind):
    if kind == "relu":
        return np.maximum(a, 0.0)
    if kind == "tanh":
        return np.tanh(a)
    return a


def _act_back(d, out, kind):
    if kind == "relu":
        return d * (out > 0)
    if kind == "tanh":
        return d * (1 - out * out)
    return d


def forward(p: dict, spec: dict, X, times=None, lengths=None, train=False, rng=None):
    """Predictions for a batch: (B, n_out), or (B, T, n_out) for a
    ``sequence`` readout. Returns (prediction, cache)."""
    X = np.asarray(X)
    if X.dtype != np.float32:
        X = X.astype(np.float64, copy=False)
    if X.ndim == 2:
        X = X[:, :, None]
    rng = rng if rng is not None else np.random.default_rng(0)
    cache = {"layers": [], "X": X}
    m_in = _mask(rng, X, spec.get("in_keep", 1.0), train)
    cur = X if m_in is None else X * m_in
    cache["in_mask"] = m_in
    finals = []
    for li, (kind, u) in enumerate(spec["cells"]):
        pre = f"{kind}_{li}"
        D = cur.shape[-1]
        if kind == "gru" and lengths is None:
            out, hT, steps = _plain_gru_forward(p, pre, u, cur)
        elif kind == "gru":
            out, hT, steps = _gru_forward(p, pre, u, cur, lengths)
        elif lengths is None:
            out, hT, steps = _plain_lstm_forward(p, pre, u, cur, kind, times)
        else:
            out, hT, steps = _lstm_forward(p, pre, kind, u, cur, times, lengths)
        om = _mask(rng, out, spec.get("cell_keep", 1.0), train) if kind in ("gru", "ln_lstm") else None
        if om is not None:
            if lengths is not None:
                raise ValueError("output dropout is not supported with variable lengths")
            out = out * om
            hT = out[..., -1, :]
        cache["layers"].append((kind, u, D, steps, om))
        finals.append(hT)
        cur = out
    ro = spec["readout"]
    if ro == "flat":
        cache["readout_in"] = X.reshape(*X.shape[:-2], -1)
        a = cache["readout_in"]
    if ro == "sequence":
        a = cur
        B, T, U = a.shape
        flat = a.reshape(B * T, U)
        y = flat @ p["output/kernel"] + p["output/bias"]
        cache["seq"] = (B, T, flat)
        return y.reshape(B, T, -1), cache
    if ro != "flat":
        a = np.concatenate(finals, axis=-1) if ro == "concat" else finals[-1]
        cache["readout_in"] = a
    dense_cache = []
    for j, (u, act) in enumerate(spec.get("dense", [])):
        z = a @ p[f"dense_{j}/kernel"] + p[f"dense_{j}/bias"][..., None, :]
        out = _act(z, act)
        dm = _mask(rng, out, spec.get("dense_keep", 1.0), train)
        dense_cache.append((a, out, act, dm))
        a = out if dm is None else out * dm
    cache["dense"] = dense_cache
    cache["head_in"] = a
    return a @ p["output/kernel"] + p["output/bias"][..., None, :], cache


def backward(p: dict, spec: dict, cache: dict, dy) -> dict:
    """Gradients of a loss whose gradient with respect to the prediction is
    ``dy``, including the L2 penalty term on hidden dense kernels."""
    grads = {}
    layers = cache["layers"]
    n_layers = len(layers)
    *models, B, T, _ = cache["X"].shape
    ro = spec["readout"]
    d_finals = [np.zeros((*models, B, u)) for (_, u, _, _, _) in layers]
    d_out_top = None
    if ro == "sequence":
        Bs, Ts, flat = cache["seq"]
        dflat = dy.reshape(Bs * Ts, -1)
        grads["output/kernel"] = flat.T @ dflat
        grads["output/bias"] = dflat.sum(axis=0)
        d_out_top = (dflat @ p["output/kernel"].T).reshape(Bs, Ts, -1)
    else:
        a = cache["head_in"]
        grads["output/kernel"] = a.swapaxes(-1, -2) @ dy
        grads["output/bias"] = dy.sum(axis=-2)
        da = dy @ p["output/kernel"].swapaxes(-1, -2)
        for j in range(len(cache["dense"]) - 1, -1, -1):
            a_in, out, act, dm = cache["dense"][j]
            if dm is not None:
                da = da * dm
            dz = _act_back(da, out, act)
            grads[f"dense_{j}/kernel"] = a_in.swapaxes(-1, -2) @ dz + spec.get("l2", 0.0) * p[f"dense_{j}/kernel"]
            grads[f"dense_{j}/bias"] = dz.sum(axis=-2)
            da = dz @ p[f"dense_{j}/kernel"].swapaxes(-1, -2)
        if ro == "concat":
            off = 0
            for li, (_, u, _, _, _) in enumerate(layers):
                d_finals[li] = da[..., off:off + u]
                off += u
        elif layers:
            d_finals[-1] = da
    d_out = d_out_top
    for li in range(n_layers - 1, -1, -1):
        kind, u, D, steps, om = layers[li]
        d_final = d_finals[li]
        if om is not None:
            # With output dropout the final output is the masked last output.
            d_out = None if d_out is None else d_out * om
            d_final = d_final * om[..., -1, :]
        pre = f"{kind}_{li}"
        if d_out is None and steps[0] != "plain":
            d_out = np.zeros((B, T, u))
        if kind == "gru" and steps[0] == "plain":
            dX = _plain_gru_backward(p, pre, u, D, steps, d_out, d_final, grads, li > 0)
        elif kind == "gru":
            dX = _gru_backward(p, pre, u, D, steps, d_out, d_final, grads)
        elif steps[0] == "plain":
            dX = _plain_lstm_backward(p, pre, u, D, steps, d_out, d_final, grads, li > 0)
        else:
            dX = _lstm_backward(p, pre, kind, u, D, steps, d_out, d_final, grads)
        d_out = dX
    for name in p:
        if name not in grads:
            grads[name] = np.zeros_like(p[name])
    return grads


def penalty(p: dict, spec: dict) -> float:
    l2 = spec.get("l2", 0.0)
    if not l2:
        return 0.0
    return 0.5 * l2 * sum(float((p[f"dense_{j}/kernel"] ** 2).sum()) for j in range(len(spec.get("dense", []))))


def mse_and_grad(pred, y, mask=None):
    """Mean squared error over all (unmasked) elements and its gradient."""
    diff = pred - y
    if mask is not None:
        diff = diff * mask
        n = max(float(mask.sum()), 1.0)
    else:
        n = float(diff.size)
    return float((diff * diff).sum() / n), 2.0 * diff / n


def adam_update(p, grads, state, lr, beta1=0.9, beta2=0.999, eps=1e-8, clip=None):
    """One Adam step in place; ``state`` holds moments ``m``, ``v`` and ``t``."""
    state["t"] = state.get("t", 0) + 1
    t = state["t"]
    c1, c2 = 1 - beta1 ** t, 1 - beta2 ** t
    for name, g in grads.items():
        if not trainable(name):
            continue
        if clip is not None:
            g = np.clip(g, -clip, clip)
        m = state["m"].setdefault(name, np.zeros_like(g))
        v = state["v"].setdefault(name, np.zeros_like(g))
        m *= beta1
        m += (1 - beta1) * g
        v *= beta2
        v += (1 - beta2) * g * g
        p[name] = p[name] - lr * (m / c1) / (np.sqrt(v / c2) + eps)
