"""Sequences of different lengths: scoring, fitting and their memory."""

import numpy as np
import pyarrow as pa

from furrow.operators import networks as N
from furrow.operators.scoring import by_length, score_ragged
from furrow.operators.training import Steps
from furrow.plans import ragged


def test_one_long_sequence_adds_only_its_own_steps():
    lengths = np.array([2, 2000, 0, 3])
    values = [list(np.arange(2.0 * n)) for n in lengths]
    held = Steps(pa.chunked_array([pa.array(values, pa.list_(pa.float64()))]), lengths, 2)
    assert len(held.steps) == 2005 + 1
    short = held[np.array([3, 0, 2])]
    assert short.tolist() == [[[0, 1], [2, 3], [4, 5]], [[0, 1], [2, 3], [0, 0]], [[0, 0]] * 3]
    assert held[np.array([2])].tolist() == [[[0, 0]]]


def test_scores_equal_those_of_each_sequence_alone(spark):
    spec = {"cells": [("gru", 3)], "readout": "last", "n_out": 2, "in_features": 2}
    p = N.init_params(spec, 4)
    rng = np.random.default_rng(8)
    x = {i: rng.normal(size=(n, 2)).tolist() for i, n in enumerate([4, 0, 700, 1, 9])}
    rows = [*x.items(), (5, [[1.0, None]]), (6, None)]
    df = spark.createDataFrame(rows, "id long, x array<array<double>>").coalesce(1)
    got = {r["id"]: r for r in score_ragged(df, p, spec, "x", 2, ["id"]).collect()}
    for i, steps in x.items():
        alone, _ = N.forward(p, spec, np.array(steps or [[0.0, 0.0]])[None], lengths=np.array([len(steps)]))
        assert np.allclose(got[i]["prediction"], alone[0]) and got[i]["seq_len"] == len(steps)
    assert got[5]["prediction"] is None and got[5]["final_state"] is None


def test_both_fits_beat_their_baselines(spark, mid_dir):
    for job in (ragged.ragged_variable_length_fit, ragged.ragged_sequence_to_sequence):
        got = {r["split"]: r for r in job(spark, mid_dir).collect()}
        assert got["test"]["rmse"] < got["test"]["baseline_rmse"] and got["train"]["rmse"] < got["train"]["baseline_rmse"]


def test_long_sequences_are_padded_apart():
    lengths = np.array([3, 1000, 5, 0, 1000, 4, 9000] + [2] * 300)
    order = np.argsort(lengths, kind="stable")
    parts = list(by_length(order, lengths, 256, 2000))
    assert np.concatenate(parts).tolist() == order.tolist()
    assert all(len(p) <= 256 and (len(p) == 1 or len(p) * lengths[p].max() <= 2000) for p in parts)
    assert len(parts) == 4
