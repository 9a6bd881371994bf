"""Per-subject daily activity against a pandas computation at sf0.01."""

from __future__ import annotations

import numpy as np

from actibin import jobs
from actibin.sources.samples import timed_samples
from frames import assert_same_rows, to_pandas


def test_subject_daily_activity(spark, sf001):
    got = to_pandas(jobs.subject_daily_activity(spark, sf001))
    s = to_pandas(timed_samples(spark.read.parquet(f"{sf001}/samples.parquet")))
    r = to_pandas(spark.read.parquet(f"{sf001}/recordings.parquet").select("recording_id", "subject_code"))
    r["subject_code"] = r.subject_code.str.strip().str.upper()
    d = s[s.Time.notna()].merge(r, on="recording_id")
    d["date"] = d.Time.dt.normalize()
    for c in ("Ax", "Ay", "Az", "SVM"):
        d[c] = d[c].where(~np.isnan(d[c].astype(float)))
    g = d.groupby(["subject_code", "date"])
    want = g[["Ax", "Ay", "Az", "SVM"]].mean().reset_index()
    want["samples"] = g.size().to_numpy()
    want["recordings"] = g.recording_id.nunique().to_numpy()
    want["missing_share"] = g.SVM.apply(lambda x: x.isna().mean()).to_numpy()
    got["date"] = got["date"].astype("datetime64[us]")
    want["date"] = want["date"].astype("datetime64[us]")
    assert_same_rows(got, want, ["subject_code", "date"])
