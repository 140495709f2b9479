"""Fitting networks as Spark jobs: local SGD with periodic averaging.

Training rows are dealt by a hash of their id into shards of about
``rows_per_shard`` rows and persisted. A task of a round trains a few shards at
once, each with parameters and random numbers of its own: small networks spend
most of their time on starting array operations, which the shards then share.
Each round, the current parameters and Adam moments travel to every shard inside
the task closure; in ``mapInArrow`` each shard first measures the incoming parameters on its
training and validation rows, then takes ``steps_per_round`` mini-batch Adam
steps on its own training rows, seeded by (seed, round, shard). Spark then
averages parameters and moments over shards weighted by row count and only
that average reaches the driver (McDonald, Hall and Mann 2010; Stich 2019).
Training rows never leave the executors. The number of shards depends on the
number of rows alone, so neither a shard's size nor the fitted model changes
with the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.operators import networks as N
from furrow.operators.scoring import by_length, list_matrix


@dataclass
class FitConfig:
    lr: float = 0.001
    batch: int = 70
    steps: int = 2000
    steps_per_round: int = 250
    decay_steps: int | None = None
    decay_rate: float = 0.96
    loss: str = "mse"
    seed: int = 7
    rows_per_shard: int = 5000
    clip: float | None = None
    #: The fitted parameters are their mean over the last round, which evens out the noise of dropout.
    average_last: bool = False
    #: Numbers that shards compute with; averages over shards are always in double precision.
    precision: str = "float64"


@dataclass
class FitResult:
    params: dict
    state: dict
    log: list = field(default_factory=list)
    shards: int = 1


def _flatten_params(p: dict, names: list[str]) -> np.ndarray:
    return np.concatenate([np.asarray(p[n], dtype=np.float64).reshape(-1) for n in names]) if names else np.zeros(0)


def _unflatten(vec: np.ndarray, like: dict, names: list[str]) -> dict:
    out, off = {}, 0
    for n in names:
        size = int(np.prod(like[n].shape))
        out[n] = vec[off:off + size].reshape(like[n].shape)
        off += size
    return out


#: Shards that one task trains at once at most; more no longer fit the processor's caches.
_TOGETHER = 8


def _tasks(spark, n_shards: int) -> int:
    """Tasks for some shards: all cores stay busy, and no task has too many."""
    cores = spark.sparkContext.defaultParallelism
    return min(n_shards, cores * math.ceil(n_shards / (_TOGETHER * cores)))


ROUND_SCHEMA = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("vals", T.ArrayType(T.DoubleType())),
    T.StructField("train_sse", T.DoubleType()),
    T.StructField("train_n", T.LongType()),
    T.StructField("val_sse", T.DoubleType()),
    T.StructField("val_n", T.LongType()),
])


def _lr_at(cfg: FitConfig, step: int) -> float:
    if cfg.decay_steps:
        return cfg.lr * cfg.decay_rate ** (step // cfg.decay_steps)
    return cfg.lr


class Steps:
    """Sequences of their own lengths, padded with zeros to the longest of
    the rows that are taken."""

    def __init__(self, column: pa.ChunkedArray, lengths: np.ndarray, width: int):
        flat = np.asarray(column.combine_chunks().flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
        self.steps = np.vstack([flat.reshape(-1, width), np.zeros((1, width))])
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        if len(self.steps) != lengths.sum() + 1:
            raise ValueError("a sequence does not hold as many steps as its length says")

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        at = np.arange(max(int(self.lengths[rows].max()), 1))
        inside = at < self.lengths[rows][:, None]
        return self.steps[np.where(inside, self.starts[rows][:, None] + at, -1)]


def _arrays(table: pa.Table, spec: dict, T_steps: int, has_times: bool, has_lengths: bool):
    width = spec["in_features"]
    tm = list_matrix(table.column("t"), T_steps) if has_times else None
    if not has_lengths:
        return list_matrix(table.column("x"), T_steps * width).reshape(-1, T_steps, width), list_matrix(table.column("y")), tm, None
    ln = np.asarray(table.column("len").to_numpy(), dtype=np.int64)
    Y = Steps(table.column("y"), ln, spec["n_out"]) if spec["readout"] == "sequence" else list_matrix(table.column("y"))
    return Steps(table.column("x"), ln, width), Y, tm, ln


def _step_mask(lengths: np.ndarray, like: np.ndarray) -> np.ndarray:
    """1 for every value within its sequence's length, else 0."""
    return np.broadcast_to((np.arange(like.shape[1]) < lengths[:, None])[:, :, None], like.shape).astype(np.float64)


def fit_network(examples: DataFrame, spec: dict, steps_len: int | None, cfg: FitConfig,
                init: dict | None = None, init_state: dict | None = None, on_round=None) -> FitResult:
    """Fit ``spec`` on ``examples`` with columns ``id`` (long, unique),
    ``role`` ('train' or 'val'), ``x`` (flattened steps_len x features inputs),
    ``y`` (flattened targets), optional ``t`` (times per step), ``len``
    (a sequence's own length in place of ``steps_len``; ``x``, and ``y`` if there is a target
    for each step, then hold just that many steps) and ``w`` (a weight per target
    element; with squared value spans as weights the loss on scaled values
    equals the squared error in original units)."""
    cols = set(examples.columns)
    single_thread_blas(examples.sparkSession)
    has_times, has_mask, has_w = "t" in cols, "len" in cols, "w" in cols
    n_train = examples.where(F.col("role") == "train").count()
    if n_train == 0:
        raise ValueError("no training rows")
    n_shards = math.ceil(n_train / cfg.rows_per_shard)
    sel = ["id", "role", "x", "y"] + (["t"] if has_times else []) + (["len"] if has_mask else []) + (
        ["w"] if has_w else [])
    # A shard is a pure function of its rows' ids, so a lost partition is
    # rebuilt with the same members.
    tasks = n_shards if has_mask else _tasks(examples.sparkSession, n_shards)
    shard = F.pmod(F.hash(F.xxhash64(F.col("id"), F.lit(cfg.seed))), F.lit(n_shards))
    data = (examples.select(*sel, shard.alias("shard"))
            .repartitionById(tasks, F.col("shard") % tasks)
            .persist(StorageLevel.MEMORY_AND_DISK))
    params = N.init_params(spec, cfg.seed)
    for k, v in (init or {}).items():
        if k not in params or np.shape(v) != params[k].shape:
            raise ValueError(f"initial value for {k} does not fit the model")
        params[k] = np.array(v, dtype=np.float64)
    names = sorted(params)
    state = init_state or {"m": {}, "v": {}, "t": 0}
    for n_ in names:
        state["m"].setdefault(n_, np.zeros_like(params[n_]))
        state["v"].setdefault(n_, np.zeros_like(params[n_]))
    log = []
    rounds = max(1, math.ceil(cfg.steps / cfg.steps_per_round))
    size = len(_flatten_params(params, names))
    end = int(state["t"]) + cfg.steps
    for r in range(rounds):
        steps_now = min(cfg.steps_per_round, cfg.steps - r * cfg.steps_per_round)
        packed = np.concatenate([_flatten_params(params, names), _flatten_params(state["m"], names),
                                 _flatten_params(state["v"], names)])
        t0 = int(state["t"])
        like = {k: params[k] for k in names}

        run = _shard_round(packed, t0, steps_now, end, r, size, like, names, spec, steps_len, has_times, has_mask, has_w,
                           cfg)
        out = data.mapInArrow(run, ROUND_SCHEMA)
        rows, avg = average_shards(out, n_shards)
        params = _unflatten(avg[:size], like, names)
        state = {"m": _unflatten(avg[size:2 * size], like, names),
                 "v": _unflatten(avg[2 * size:], like, names), "t": t0 + steps_now}
        tr_sse, tr_n, va_sse, va_n = rows
        log.append((t0, "train", tr_sse / tr_n if tr_n else None, _lr_at(cfg, t0)))
        if va_n:
            log.append((t0, "val", va_sse / va_n, _lr_at(cfg, t0)))
        if on_round is not None:
            on_round(r, t0, params, log)
    data.unpersist()
    return FitResult(params=params, state=state, log=log, shards=n_shards)


def _shard_round(packed, t0, steps_now, end, r, size, like, names, spec, steps_len, has_times, has_mask, has_w, cfg):
    """The function of one round for the shards of a task: measure, then train."""

    def measure(p, X, Y, tm, ln, Wt, idx):
        if ln is None:
            parts = (idx[s:s + 512] for s in range(0, len(idx), 512))
        else:
            parts = by_length(idx[np.argsort(ln[idx], kind="stable")], ln, 512)
        total, cnt = 0.0, 0
        for b in parts:
            pred, _ = _run_forward(p, spec, X, tm, ln, b)
            diff = np.asarray(pred - Y[b], dtype=np.float64)
            if Wt is not None:
                diff = diff * np.sqrt(Wt[b])
            if pred.ndim == 3:
                inside = _step_mask(ln[b], pred)
                diff = diff * inside
                cnt += int(inside.sum())
            else:
                cnt += diff.size
            total += float((diff * diff).sum())
        return total, cnt

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("shard", "ascending"), ("id", "ascending")])
        if table.num_rows == 0:
            return
        start = packed.astype(cfg.precision)
        p = _unflatten(start[:size], like, names)
        X, Y, tm, ln = _arrays(table, spec, steps_len, has_times, has_mask)
        if ln is None:
            X, Y = X.astype(cfg.precision), Y.astype(cfg.precision)
        Wt = list_matrix(table.column("w")) if has_w else None
        train = np.asarray(pc.equal(table.column("role"), "train"), dtype=bool)
        shards, first = np.unique(table.column("shard").to_numpy(), return_index=True)
        rows = [np.arange(a, b) for a, b in zip(first, [*first[1:], table.num_rows])]
        sse = [[measure(p, X, Y, tm, ln, Wt, i[train[i] == which]) for which in (True, False)] for i in rows]
        used = [i[train[i]] for i in rows]
        rngs = [np.random.default_rng([cfg.seed, r, int(k)]) for k in shards]
        averaged = cfg.average_last and t0 + steps_now >= end
        done = np.tile(start.astype(np.float64), (len(shards), 1))
        # Shards that take batches of one size train together.
        batch = np.array([min(cfg.batch, len(i)) for i in used])
        for n in np.unique(batch[batch > 0]):
            group = np.flatnonzero(batch == n)
            for which in [group] if ln is None else group[:, None]:
                done[which] = _train(start, t0, steps_now, averaged, size, like, names, spec, cfg, X, Y, tm, ln, Wt,
                                     [used[k] for k in which], [rngs[k] for k in which])
        yield from pa.table({
            "shard": pa.array(shards, pa.int32()), "n_train": pa.array([len(i) for i in used], pa.int64()),
            "vals": pa.array(list(done), pa.list_(pa.field("element", pa.float64()))),
            "train_sse": pa.array([m[0][0] for m in sse]), "train_n": pa.array([m[0][1] for m in sse], pa.int64()),
            "val_sse": pa.array([m[1][0] for m in sse]), "val_n": pa.array([m[1][1] for m in sse], pa.int64()),
        }).to_batches()

    return run


def _train(start, t0, steps, averaged, size, like, names, spec, cfg, X, Y, tm, ln, Wt, rows, rngs) -> np.ndarray:
    """Parameters and Adam moments of each shard after its own mini-batch steps,
    on its own ``rows`` and with its own random numbers. Sequences of various
    lengths (``ln``) are trained one shard at a time."""
    models = len(rows)
    flat, m, v = (np.tile(start[k * size:(k + 1) * size], (models, 1)) for k in range(3))
    state = {"m": {"all": m}, "v": {"all": v}, "t": t0}
    mean = np.zeros((models, size))
    scale = None if Wt is None else np.array([Wt[i].mean() for i in rows])[:, None, None]
    by_len = None if ln is None else rows[0][np.argsort(ln[rows[0]], kind="stable")]
    n = min(cfg.batch, len(rows[0]))
    at = np.cumsum([0, *(like[k].size for k in names)])
    # Views of the joined parameters, so that one Adam step covers them all.
    p = {k: flat[:, a:b].reshape(models, *like[k].shape) for k, a, b in zip(names, at, at[1:])}
    if ln is not None:
        p = {k: w[0] for k, w in p.items()}
    fixed = np.concatenate([np.full(like[k].size, not N.trainable(k)) for k in names])
    for _ in range(steps):
        if ln is None:
            b = np.stack([i[g.choice(len(i), size=n, replace=False)] for i, g in zip(rows, rngs)])
        else:
            # Variable lengths: a batch is a run of rows of similar length,
            # so a rare very long sequence does not stretch every batch.
            first = int(rngs[0].integers(0, max(len(by_len) - cfg.batch, 0) + 1))
            b = by_len[first:first + cfg.batch]
        pred, cache = _run_forward(p, spec, X, tm, ln, b, train=True, rng=rngs if ln is None else rngs[0])
        yb = Y[b]
        if ln is None:
            diff = pred - yb
            weight = 1.0 if Wt is None else (Wt[b] / scale).astype(diff.dtype)
            d = diff * weight * (2.0 / diff[0].size)
            loss = (diff * diff * weight).mean(axis=(1, 2), keepdims=True)
        else:
            loss, d = N.mse_and_grad(pred, yb, _step_mask(ln[b], pred) if pred.ndim == 3 else None)
            if Wt is not None:
                d = d * (Wt[b] / scale[0])
                loss = ((pred - yb) ** 2 * Wt[b]).mean() / scale[0]
        if cfg.loss == "rmse":
            d = d / (2.0 * np.sqrt(np.maximum(loss, 1e-12)))
        g = N.backward(p, spec, cache, d)
        slopes = np.concatenate([g[k].reshape(models, -1) for k in names], axis=1)
        slopes[:, fixed] = 0.0
        new = {"all": flat}
        N.adam_update(new, {"all": slopes}, state, _lr_at(cfg, state["t"]), clip=cfg.clip)
        flat[:] = new["all"]
        if averaged:
            mean += flat / steps
    return np.concatenate([mean if averaged else flat, m, v], axis=1)


# Shard results that one task adds up.
_FAN_IN = 32


def _add_up(batches):
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: r["shard"])
    if not rows:
        return
    total = {c: sum(r[c] for r in rows) for c in ("n_train", "train_sse", "train_n", "val_sse", "val_n")}
    vals = np.zeros(len(rows[0]["vals"]))
    for r in rows:
        vals += r["n_train"] * np.asarray(r["vals"], dtype=np.float64)
    yield pa.RecordBatch.from_pydict({
        "shard": pa.array([rows[0]["shard"]], pa.int32()), "n_train": pa.array([total["n_train"]], pa.int64()),
        "vals": pa.array([vals / max(total["n_train"], 1)], pa.list_(pa.field("element", pa.float64()))),
        "train_sse": pa.array([float(total["train_sse"])]), "train_n": pa.array([total["train_n"]], pa.int64()),
        "val_sse": pa.array([float(total["val_sse"])]), "val_n": pa.array([total["val_n"]], pa.int64())})


def average_shards(out: DataFrame, n_shards: int):
    """Row-count weighted mean of the shards' parameter vectors, and the
    summed losses, added up in a tree of tasks; one row reaches the driver."""
    parts = n_shards
    while True:
        parts = math.ceil(parts / _FAN_IN)
        out = out.repartitionById(parts, F.col("shard") % parts).mapInArrow(_add_up, ROUND_SCHEMA)
        if parts == 1:
            break
    row = out.collect()[0]
    return (row["train_sse"], row["train_n"], row["val_sse"], row["val_n"]), np.asarray(row["vals"], dtype=np.float64)


def _run_forward(p, spec, X, tm, ln, b, train=False, rng=None):
    """Forward pass on rows ``b``."""
    return N.forward(p, spec, X[b], times=None if tm is None else tm[b], lengths=None if ln is None else ln[b],
                     train=train, rng=rng)


def single_thread_blas(spark) -> None:
    """Python workers run one task per core; a multi-threaded BLAS inside
    each would oversubscribe the cores. Like ``spark.executorEnv.*``, this
    sets the variable for workers started from now on, unless already set."""
    env = spark.sparkContext.environment
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        env.setdefault(var, "1")
