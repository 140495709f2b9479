"""Scoring with stored or fitted weights inside Arrow batches.

The weights are bounded by the model's architecture (checked when they are
loaded), so they travel inside the task closure; the data never leaves the
executors. Each batch is turned into NumPy matrices once, so the per-row cost
is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from furrow.operators import networks as N


def list_matrix(arr: pa.Array, width: int | None = None) -> np.ndarray:
    """(n, width) float matrix from a list<double> column of equal lengths."""
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    n = len(arr)
    flat = np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    if n == 0:
        return np.zeros((0, width or 0))
    w = width if width is not None else flat.size // n
    return flat.reshape(n, w)


def nested_tensor(arr: pa.Array, steps: int, width: int) -> np.ndarray:
    """(n, steps, width) tensor from list<list<double>> of fixed shape."""
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    flat = np.asarray(arr.flatten().flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    return flat.reshape(len(arr), steps, width)


def list_array(mat: np.ndarray, value_type=pa.float64()) -> pa.Array:
    n, w = mat.shape
    offsets = pa.array(np.arange(0, n * w + 1, w, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), value_type))


def _to_arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def by_length(order: np.ndarray, lengths: np.ndarray, most_rows: int, most_steps: int = 50_000) -> Iterator[np.ndarray]:
    """Cut ``order``, rows by rising length, into parts of few enough steps
    once padded, so that a few very long sequences don't stretch many others."""
    while len(order):
        part = order[:most_rows]
        fit = np.count_nonzero(np.arange(1, len(part) + 1) * lengths[part] <= most_steps)
        part = part[:max(1, fit)]
        yield part
        order = order[len(part):]


def map_batches(df: DataFrame, keep: list[str], fn: Callable[[pa.RecordBatch], dict],
                added: T.StructType) -> DataFrame:
    """Run ``fn`` on every Arrow batch; it returns new columns as arrays.
    Output keeps the ``keep`` columns followed by ``added``."""
    out_schema = T.StructType([df.schema[c] for c in keep] + list(added.fields))
    arrow_schema = _to_arrow_schema(out_schema)

    def run(batches):
        for b in batches:
            new = fn(b)
            cols = [b.column(c) for c in keep] + [new[f.name] for f in added.fields]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def score_affine(df: DataFrame, features: str, kernel: np.ndarray, bias: np.ndarray,
                 keep: list[str], out: str = "logits") -> DataFrame:
    """Adds ``features @ kernel + bias`` as an array column."""
    kernel = np.asarray(kernel, dtype=np.float64)
    bias = np.asarray(bias, dtype=np.float64)
    width = kernel.shape[0]

    def fn(b):
        X = list_matrix(b.column(features), width)
        return {out: list_array(X @ kernel + bias)}

    return map_batches(df, keep, fn, T.StructType([T.StructField(out, T.ArrayType(T.DoubleType(), False))]))


def score_mlp(df: DataFrame, x: str, layers: list[tuple[np.ndarray, np.ndarray, str]],
              keep: list[str], out: str = "prediction") -> DataFrame:
    """Feed-forward network on a scalar column; ``layers`` are (kernel, bias,
    activation) with activation relu, tanh or linear."""

    def fn(b):
        a = np.asarray(b.column(x).to_numpy(zero_copy_only=False), dtype=np.float64)[:, None]
        for W, bias, act in layers:
            a = N._act(a @ W + bias, act)
        return {out: pa.array(a[:, 0], pa.float64())}

    return map_batches(df, keep, fn, T.StructType([T.StructField(out, T.DoubleType())]))


def score_network(df: DataFrame, params: dict, spec: dict, x: str, steps: int, keep: list[str],
                  times: str | None = None, out: str = "forecast") -> DataFrame:
    """Forecast per window from a fixed-shape input column: ``x`` is
    array<double> (one feature) or array<array<double>> (several); the result
    is array<double> of width ``spec['n_out']``. Dropout is off."""
    width = spec["in_features"]

    def fn(b):
        col = b.column(x)
        if width == 1 and not pa.types.is_list(col.type.value_type):
            X = list_matrix(col, steps)[:, :, None]
        else:
            X = nested_tensor(col, steps, width)
        tm = list_matrix(b.column(times), steps) if times else None
        pred = np.zeros((len(X), spec["n_out"]))
        for s in range(0, len(X), 4096):
            pred[s:s + 4096], _ = N.forward(params, spec, X[s:s + 4096],
                                            times=None if tm is None else tm[s:s + 4096])
        return {out: list_array(pred)}

    return map_batches(df, keep, fn, T.StructType([T.StructField(out, T.ArrayType(T.DoubleType(), False))]))


def step_counts(col: pa.Array) -> np.ndarray:
    """Steps of each sequence; a NULL has none."""
    return np.asarray(pa.compute.list_value_length(col).fill_null(0), dtype=np.int64)


def ragged_tensor(col: pa.Array, width: int):
    """Pad a list<list<double>> batch to (n, max_len, width), with lengths
    and a flag for rows holding a NULL step, a NULL value or a step of
    another width. Works on the Arrow buffers, without per-row Python."""
    col = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    n = len(col)
    lengths = step_counts(col)
    steps = col.flatten()
    n_steps = len(steps)
    step_ok = np.asarray(steps.is_valid(), dtype=bool)
    step_len = step_counts(steps)
    vals = steps.flatten()
    v_ok = np.asarray(vals.is_valid(), dtype=bool)
    v = np.asarray(vals.fill_null(0.0).to_numpy(zero_copy_only=False), dtype=np.float64)
    v_ok = v_ok & ~np.isnan(v)
    starts = np.concatenate([[0], np.cumsum(step_len)])[:-1]
    null_in_step = np.zeros(n_steps, dtype=bool)
    if len(v):
        owner = np.repeat(np.arange(n_steps), step_len)
        np.logical_or.at(null_in_step, owner, ~v_ok)
    good = step_ok & (step_len == width) & ~null_in_step
    step_row = np.repeat(np.arange(n), lengths)
    first = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    step_pos = np.arange(n_steps) - np.repeat(first, lengths)
    bad = np.zeros(n, dtype=bool)
    bad[step_row[~good]] = True
    X = np.zeros((n, max(int(lengths.max()) if n else 0, 1), width))
    g = np.nonzero(good)[0]
    if len(g):
        X[step_row[g], step_pos[g], :] = v[starts[g][:, None] + np.arange(width)[None, :]]
    return X, lengths, bad


def score_ragged(df: DataFrame, params: dict, spec: dict, x: str, width: int, keep: list[str]) -> DataFrame:
    """Final state and prediction of a recurrent model over variable-length
    sequences; past each length the state stops changing. A sequence holding
    a NULL gives NULL outputs; an empty one gives the zero state. Rows of a
    batch are padded and processed in groups of similar length, so that a long
    outlier does not stretch the others."""
    units = spec["cells"][-1][1]

    def fn(b):
        lengths = step_counts(b.column(x))
        n = len(lengths)
        bad = np.zeros(n, dtype=bool)
        state = np.zeros((n, units))
        pred = np.zeros((n, spec["n_out"]))
        for idx in by_length(np.argsort(lengths, kind="stable"), lengths, 512):
            Xi, _, bad[idx] = ragged_tensor(b.column(x).take(pa.array(idx)), width)
            yhat, cache = N.forward(params, spec, Xi, lengths=lengths[idx])
            pred[idx] = yhat
            hT = cache["readout_in"][:, -units:]
            state[idx] = hT
        st = list_array(state)
        pr = list_array(pred)
        mask = pa.array(bad)
        return {
            "seq_len": pa.array(lengths.astype(np.int32)),
            "final_state": pa.compute.if_else(mask, pa.nulls(n, st.type), st),
            "prediction": pa.compute.if_else(mask, pa.nulls(n, pr.type), pr),
        }

    added = T.StructType([
        T.StructField("seq_len", T.IntegerType()),
        T.StructField("final_state", T.ArrayType(T.DoubleType(), False)),
        T.StructField("prediction", T.ArrayType(T.DoubleType(), False)),
    ])
    return map_batches(df, keep, fn, added)
