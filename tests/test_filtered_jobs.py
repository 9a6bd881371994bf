"""Filtered jobs at sf0.01 against a brute-force pandas computation.

The brute force runs the band-pass as the plain sequential recursion over
each recording's distinct samples in sample order, then bins with pandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from actibin import jobs
from actibin.operators.filter_design import design
from frames import assert_same_rows, sos_filter, to_pandas


def _wall(text: pd.Series) -> pd.Series:
    s = text.str.strip()
    ok = s.str.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", na=False)
    core = s.str.extract(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)")
    t = pd.to_datetime(core[0] + " " + core[1], format="%Y-%m-%d %H:%M:%S.%f", errors="coerce")
    t2 = pd.to_datetime(core[0] + " " + core[1], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    return t.fillna(t2).where(ok)


def _filtered(samples: pd.DataFrame) -> pd.DataFrame:
    d = samples.drop_duplicates(["recording_id", "sample_idx"]).sort_values(["recording_id", "sample_idx"])
    sos = design(0.5, 20.0, 100.0, 4).sos
    parts = []
    for rid, g in d.groupby("recording_id", sort=False):
        g = g.copy()
        for c, o in (("ax", "Ax"), ("ay", "Ay"), ("az", "Az")):
            x = g[c].to_numpy(float)
            bad = ~np.isfinite(x)
            y = sos_filter(sos, np.where(bad, 0.0, x))
            if bad.any():
                y[np.argmax(bad):] = np.nan
            g[o] = y
        parts.append(g)
    out = pd.concat(parts)
    out["Time"] = _wall(out["time_text"])
    norm = np.sqrt(out.Ax ** 2 + out.Ay ** 2 + out.Az ** 2)
    out["SVM"] = np.maximum(0.0, norm - 1.0).where(out[["Ax", "Ay", "Az"]].notna().all(axis=1))
    return out


def _epochs(rows: pd.DataFrame, width: str) -> pd.DataFrame:
    res = []
    for rid, g in rows[rows.Time.notna()].groupby("recording_id"):
        m = g.set_index("Time")[["Ax", "Ay", "Az", "SVM"]].resample(width, origin="start_day").mean()
        m = m.reset_index()
        m.insert(0, "recording_id", rid)
        res.append(m)
    return pd.concat(res, ignore_index=True)


@pytest.fixture(scope="module")
def brute(spark, sf001):
    samples = to_pandas(spark.read.parquet(f"{sf001}/samples.parquet"))
    return _filtered(samples)


def test_sample_svm_filtered(spark, sf001, brute):
    got = to_pandas(jobs.sample_svm_filtered(spark, sf001))
    want = brute[["recording_id", "sample_idx", "Time", "Ax", "Ay", "Az", "SVM"]]
    assert_same_rows(got, want, ["recording_id", "sample_idx"])


@pytest.mark.parametrize("job,width", [("preprocess_table", "3min"), ("epoch_hourly_filtered", "1h")])
def test_filtered_epochs(spark, sf001, brute, job, width):
    got = to_pandas(getattr(jobs, job)(spark, sf001))
    assert_same_rows(got, _epochs(brute, width), ["recording_id", "Time"])


def test_bandpass_axes(spark, sf001, brute):
    got = to_pandas(jobs.bandpass_axes(spark, sf001))
    assert_same_rows(got, brute[["recording_id", "sample_idx", "Ax", "Ay", "Az"]], ["recording_id", "sample_idx"])


def test_bandpass_single_axis(spark, sf001):
    samples = to_pandas(spark.read.parquet(f"{sf001}/samples.parquet"))
    d = samples.drop_duplicates(["recording_id", "sample_idx"]).sort_values(["recording_id", "sample_idx"])
    sos = design(0.25, 12.0, 100.0, 2).sos
    parts = []
    for rid, g in d.groupby("recording_id", sort=False):
        x = g.az.to_numpy(float)
        bad = ~np.isfinite(x)
        y = sos_filter(sos, np.where(bad, 0.0, x))
        if bad.any():
            y[np.argmax(bad):] = np.nan
        parts.append(pd.DataFrame({"recording_id": rid, "sample_idx": g.sample_idx.to_numpy(), "az_filtered": y}))
    got = to_pandas(jobs.bandpass_single_axis(spark, sf001))
    assert_same_rows(got, pd.concat(parts), ["recording_id", "sample_idx"])


def test_epoch_30s_filtered(spark, sf001, brute):
    got = to_pandas(jobs.epoch_30s_filtered(spark, sf001))
    assert_same_rows(got, _epochs(brute, "30s"), ["recording_id", "Time"])


PANDAS_RULE = {"3T": "3min", "30S": "30s", "1min": "1min", "1h": "1h", "7min": "7min", "5min": "5min",
               "3min": "3min", "1D": "1D", "2D": "2D", "W": "W", "MS": "MS", "ME": "ME", "B": "B",
               "15min": "15min", "1h30min": "90min"}


def test_preprocess_by_profile(spark, sf001):
    status = to_pandas(jobs.check_manifest(spark, sf001))
    kinds = to_pandas(spark.read.parquet(f"{sf001}/recordings.parquet").select("recording_id", "source_kind"))
    ok = status.merge(kinds, on="recording_id")
    ok = ok[(ok.status == "ok") & (ok.source_kind == "table")]
    samples = to_pandas(spark.read.parquet(f"{sf001}/samples.parquet"))
    d = samples.drop_duplicates(["recording_id", "sample_idx"]).sort_values(["recording_id", "sample_idx"])
    parts = []
    for st in ok.itertuples():
        g = d[d.recording_id == st.recording_id].copy()
        for c, o in (("ax", "Ax"), ("ay", "Ay"), ("az", "Az")):
            x = g[c].to_numpy(float)
            if st.apply_filter:
                bad = ~np.isfinite(x)
                y = sos_filter(design(st.low_cutoff, st.high_cutoff, st.sample_rate, 4).sos, np.where(bad, 0.0, x))
                if bad.any():
                    y[np.argmax(bad):] = np.nan
                g[o] = y
            else:
                g[o] = np.where(np.isnan(x), np.nan, x)
        g["Time"] = _wall(g.time_text)
        norm = np.sqrt(g.Ax ** 2 + g.Ay ** 2 + g.Az ** 2)
        g["SVM"] = np.maximum(0.0, norm - 1.0).where(g[["Ax", "Ay", "Az"]].notna().all(axis=1))
        timed = g[g.Time.notna()].set_index("Time")[["Ax", "Ay", "Az", "SVM"]]
        if timed.empty:
            continue
        rule = PANDAS_RULE[st.binsize]
        origin = {"origin": "start_day"} if rule not in ("W", "MS", "ME", "B") else {}
        m = timed.resample(rule, **origin).mean()
        m = m.reset_index()
        m.insert(0, "recording_id", st.recording_id)
        m["binsize"] = st.binsize
        parts.append(m)
    want = pd.concat(parts, ignore_index=True)
    got = to_pandas(jobs.preprocess_by_profile(spark, sf001))
    assert_same_rows(got, want, ["recording_id", "Time"])


def test_activity_series_is_ordered_default_epochs(spark, sf001):
    got = to_pandas(jobs.activity_series(spark, sf001))
    keys = list(zip(got.recording_id, got.Time))
    assert keys == sorted(keys)
    want = to_pandas(jobs.preprocess_table(spark, sf001))[["recording_id", "Time", "SVM"]]
    assert_same_rows(got, want, ["recording_id", "Time"])
