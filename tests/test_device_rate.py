"""Measured sample rates and the comparison of profiles, against plain computations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from actibin import jobs
from actibin.operators.quality import device_rate
from frames import assert_same_rows, to_pandas


def test_steps_between_samples(spark):
    # Made-up times: 50 Hz over a block border, a lost sample, a clock jump back, a pause, an unknown time, copies.
    start = 65_530
    times = {start + i: i * 20_000 for i in range(12)}
    times |= {start + 13: 300_000, start + 14: 100_000, start + 15: 1_100_000, start + 16: 2_100_001, start + 17: None, start + 18: 2_200_000}
    rows = [(1, at, t) for at, t in times.items()] * 2 + [(2, 0, 5)]
    got = device_rate(spark.createDataFrame(rows, "recording_id long, sample_idx long, t_us long")).collect()
    assert [(r.recording_id, r.steps) for r in got] == [(1, 12)]
    assert abs(got[0].device_rate - 12 / (11 * 0.02 + 1.0)) < 1e-9


def test_filter_band_check(spark, sf001):
    got = to_pandas(jobs.filter_band_check(spark, sf001))
    status = to_pandas(jobs.check_manifest(spark, sf001))
    runs = status[(status.status == "ok") & (status.apply_filter == True)]  # null is not true
    assert sorted(got.recording_id) == sorted(runs.recording_id)
    times = to_pandas(jobs.parse_sample_time(spark, sf001)).sort_values(["recording_id", "sample_idx"])
    for r in got.merge(runs, on="recording_id").itertuples():
        g = times[times.recording_id == r.recording_id]
        if g.empty:
            continue  # a CSV recording
        rise = g.Time.diff().dt.total_seconds().to_numpy()
        rise = rise[(g.sample_idx.diff() == 1) & (rise > 0) & (rise <= 1)]
        assert r.steps == len(rise)
        if len(rise):
            rate = len(rise) / rise.sum()
            assert np.allclose([r.device_rate, r.real_low, r.real_high],
                               [rate, r.low_cutoff * rate / r.sample_rate, r.high_cutoff * rate / r.sample_rate])


def test_compare_profiles_holds_each_recordings_own_run(spark, sf001):
    got = to_pandas(jobs.compare_profiles(spark, sf001))
    assert not got.duplicated(["profile_id", "recording_id"]).any()
    own = to_pandas(spark.read.parquet(f"{sf001}/recordings.parquet").select("recording_id", "profile_id")).dropna()
    epochs = to_pandas(jobs.preprocess_by_profile(spark, sf001)).groupby("recording_id").SVM
    want = pd.DataFrame({"epochs": epochs.size(), "empty_epochs": epochs.size() - epochs.count(),
                         "mean_svm": epochs.mean(), "max_svm": epochs.max()}).reset_index().merge(own, on="recording_id")
    assert len(want) > 0
    assert_same_rows(got.merge(want[["profile_id", "recording_id"]]), want, ["recording_id"])
