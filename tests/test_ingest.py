"""The clean sample table, its quarantine and orphan reports, and reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from actibin import jobs
from actibin.sources.samples import ingest_job
from frames import to_pandas

SCHEMA = ("recording_id bigint, sample_idx bigint, time_text string, ax double, ay double, az double, "
          "received_at timestamp")


def test_ingest_job(spark):
    at = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up uploads: a copy of one row, a junk time, a missing time, an unknown recording.
    rows = [(1, 0, "2024-03-05 10:00:00.000", 0.0, 0.0, 1.0, at),
            (1, 0, "2024-03-05 10:00:00.000", 0.0, 0.0, 1.0, at),
            (1, 1, "--:--:--", 0.1, 0.0, 1.0, at),
            (1, 2, None, float("nan"), 0.0, 1.0, at),
            (7, 0, "2024-03-05T10:00:00.010+01:00", 0.0, float("inf"), 1.0, at)]
    samples = spark.createDataFrame(rows, SCHEMA)
    recordings = spark.createDataFrame([(1,)], "recording_id bigint")
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "clean")
    for _ in range(2):  # a rerun replaces the tables
        paths = ingest_job(samples, recordings, out)
    clean = spark.read.parquet(paths["clean"]).orderBy("recording_id", "sample_idx").collect()
    assert [(r.recording_id, r.sample_idx) for r in clean] == [(1, 0), (1, 1), (1, 2), (7, 0)]
    assert str(clean[3].Time) == "2024-03-05 10:00:00.010000" and clean[1].Time is None and clean[2].Time is None
    quarantined = spark.read.parquet(paths["quarantine"]).collect()
    assert [(r.recording_id, r.sample_idx) for r in quarantined] == [(1, 1)]
    orphans = spark.read.parquet(paths["orphans"]).collect()
    assert [(r.recording_id, r.rows) for r in orphans] == [(7, 1)]


def test_clean_table_is_stored_in_order(spark, sf001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files even for a small table
    try:
        got = jobs.ingest_clean_table(spark, sf001).select("recording_id", "sample_idx", "part").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = to_pandas(spark.read.parquet(f"{sf001}/samples.parquet").select("recording_id", "sample_idx").distinct())
    assert len(got) == len(want) and not got.duplicated(["recording_id", "sample_idx"]).any()
    parts = got.sort_values(["recording_id", "sample_idx"]).part
    assert parts.is_monotonic_increasing and parts.max() > 0 and set(parts) == set(range(parts.max() + 1))
