"""Band-pass design and the blocked distributed filter against a plain sequential recursion."""

from __future__ import annotations

import math

import numpy as np
import pytest

from actibin.operators.bandpass import bandpass, block_ends
from actibin.operators.filter_design import (
    butter_bandpass_sos, design, frequency_gain, polynomial_coefficients, pole_radius,
)
from frames import sos_filter, to_pandas


def test_default_design_matches_textbook_coefficients():
    d = design(0.5, 20.0, 100.0, 4)
    b, a = polynomial_coefficients(d.sos)
    g = 0.04299911509624236
    assert np.allclose(b, g * np.array([1, 0, -4, 0, 6, 0, -4, 0, 1]), rtol=1e-12, atol=1e-15)
    assert np.allclose(a, [1, -4.750852873449886, 9.74803828289117, -11.61718381935393, 9.105102432554403,
                           -4.860065248062243, 1.6714553405834507, -0.32940269151425133, 0.03290930798725281],
                       rtol=1e-10)
    assert np.allclose(d.input_output[0, :6], [0.042999115, 0.204282470, 0.379362477, 0.310470604, 0.016630556, -0.191380686],
                       atol=1e-9)
    assert abs(pole_radius(d.sos) - 0.9884215) < 1e-7


@pytest.mark.parametrize("freq,gain", [(0, 0.0), (0.1, 0.001471), (0.5, 0.707107), (5, 1.0), (20, 0.707107),
                                       (30, 0.072688), (40, 0.002859)])
def test_default_gain(freq, gain):
    assert abs(frequency_gain(design(0.5, 20.0, 100.0, 4).sos, freq, 100.0) - gain) < 1e-6


@pytest.mark.parametrize("order,low,high,rate", [(1, 0.5, 20, 100), (2, 0.25, 12, 100), (3, 1, 8, 50), (5, 0.5, 10, 30)])
def test_edges_at_half_power(order, low, high, rate):
    sos = butter_bandpass_sos(low, high, rate, order)
    assert len(sos) == order
    assert abs(frequency_gain(sos, low, rate) - 1 / math.sqrt(2)) < 1e-9
    assert abs(frequency_gain(sos, high, rate) - 1 / math.sqrt(2)) < 1e-9
    assert frequency_gain(sos, 0.0, rate) < 1e-12


def test_order_one_closed_form():
    sos = butter_bandpass_sos(12.5, 37.5, 100.0, 1)
    assert np.allclose(sos_filter(sos, np.array([1.0, 2.0, 4.0, 8.0])), [0.5, 1.0, 1.5, 3.0], atol=1e-12)


def _sequential(x: np.ndarray, sos) -> np.ndarray:
    bad = ~np.isfinite(x)
    y = sos_filter(sos, np.where(bad, 0.0, x))
    if bad.any():
        y[np.argmax(bad):] = np.nan
    return y


@pytest.mark.parametrize("block_size", [64, 1000, 1 << 18])
def test_blocked_filter_equals_sequential(spark, block_size):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up signals: a long recording with lost stretches, a short one, one with a dropout.
    idx_a = np.concatenate([np.arange(0, 3000), np.arange(3500, 3600), np.arange(9000, 12000)])
    for rid, idx in ((1, idx_a), (2, np.arange(0, 50)), (3, np.arange(0, 4000))):
        x = rng.normal(size=(len(idx), 3)) + [0.0, 0.0, 1.0]
        if rid == 3:
            x[1234, 1] = np.nan
            x[2000, 2] = np.inf
        for i, v in zip(idx, x):
            rows.append((rid, int(i), float(v[0]), float(v[1]), float(v[2])))
    rows += rows[100:160]  # repeated upload block: copies count once
    df = spark.createDataFrame(rows, "recording_id long, sample_idx long, ax double, ay double, az double")
    got = to_pandas(bandpass(df, ["ax", "ay", "az"], block_size=block_size))
    d = design(0.5, 20.0, 100.0, 4)
    assert len(got) == len({(r[0], r[1]) for r in rows})
    for rid in (1, 2, 3):
        want_rows = sorted({(r[1], r[2], r[3], r[4]) for r in rows if r[0] == rid})
        g = got[got.recording_id == rid].sort_values("sample_idx")
        for j, col in enumerate(["ax", "ay", "az"]):
            want = _sequential(np.array([w[j + 1] for w in want_rows]), d.sos)
            have = g[col].to_numpy(float)
            assert (np.isnan(want) == np.isnan(have)).all()
            m = ~np.isnan(want)
            assert np.allclose(have[m], want[m], rtol=1e-9, atol=1e-11)


def test_per_recording_settings(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=600)
    rows = [(rid, i, float(v)) for rid in (1, 2) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "recording_id long, sample_idx long, v double")
    st = spark.createDataFrame([(1, 100.0, 0.5, 20.0, 4), (2, 30.0, 1.0, 8.0, 2)],
                               "recording_id long, sample_rate double, low_cutoff double, high_cutoff double, order int")
    got = to_pandas(bandpass(df, ["v"], settings=st, block_size=128)).sort_values(["recording_id", "sample_idx"])
    assert np.allclose(got[got.recording_id == 1].v, sos_filter(design(0.5, 20, 100, 4).sos, x), atol=1e-11)
    assert np.allclose(got[got.recording_id == 2].v, sos_filter(design(1.0, 8.0, 30.0, 2).sos, x), atol=1e-11)


def test_invalid_band_fails_before_work(spark):
    df = spark.createDataFrame([(1, 0, 1.0)], "recording_id long, sample_idx long, v double")
    with pytest.raises(ValueError):
        bandpass(df, ["v"], low=20.0, high=20.0)


def test_huge_value_leaves_no_trace_beyond_the_recursion(spark):
    x = np.random.default_rng(5).normal(size=30_000)
    x[700] = 1e8
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(x)], "recording_id long, sample_idx long, v double")
    got = to_pandas(bandpass(df, ["v"], block_size=4096)).sort_values("sample_idx").v.to_numpy()
    assert np.allclose(got, sos_filter(design(0.5, 20.0, 100.0, 4).sos, x), rtol=1e-6, atol=1e-9)


def test_filter_continues_from_stored_block_ends(spark):
    x = np.random.default_rng(6).normal(size=1000)
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(x)], "recording_id long, sample_idx long, v double")
    ends = block_ends(df, ["v"], block_size=100)
    got = to_pandas(bandpass(df.where("sample_idx >= 700"), ["v"], ends=ends, block_size=100)).sort_values("sample_idx")
    assert list(got.sample_idx) == list(range(700, 1000))
    assert np.allclose(got.v, sos_filter(design(0.5, 20.0, 100.0, 4).sos, x)[700:], atol=1e-11)


def test_samples_are_shuffled_once_by_block(spark):
    df = spark.range(1000).selectExpr("id % 3 recording_id", "id sample_idx", "rand() v", "id * 10 t_us")
    out = bandpass(df, ["v"], carry=["t_us"])
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_empty_table(spark):
    df = spark.createDataFrame([], "recording_id long, sample_idx long, v double")
    assert bandpass(df, ["v"]).count() == 0
