"""Epoch bins (fixed and calendar), fill, gaps and the whole preprocessing."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from actibin.functions.timeparse import wall_micros_from_text
from actibin.operators.epochs import epoch_means
from actibin.operators.quality import epoch_gaps
from actibin.plans.preprocess import preprocess


def _rows(spark, pairs):
    df = spark.createDataFrame([(1, t, v) for t, v in pairs], "recording_id long, t string, v double")
    return df.select("recording_id", wall_micros_from_text(F.col("t")).alias("t_us"), F.col("v").alias("Ax"))


def _epochs(spark, pairs, binsize, fill=True):
    out = epoch_means(_rows(spark, pairs), binsize, value_cols=["Ax"], fill=fill).orderBy("Time")
    return [(r.Time.strftime("%Y-%m-%d %H:%M"), r.Ax) for r in out.collect()]


CALENDAR = [("2024-01-05 10:00:00", 1.0), ("2024-01-07 23:00:00", 2.0), ("2024-01-08 00:00:00", 4.0),
            ("2024-01-31 12:00:00", 8.0), ("2024-02-01 00:00:00", 16.0)]


def test_three_minute_bins_skip_nan_and_untimed_rows(spark):
    pairs = [("2024-01-01 00:10:00", 1.0), ("2024-01-01 00:01:00", 2.0), ("2024-01-01 00:03:00", 3.0),
             (None, 4.0), ("2024-01-01 00:02:00", float("nan"))]
    assert _epochs(spark, pairs, "3T") == [("2024-01-01 00:00", 2.0), ("2024-01-01 00:03", 3.0),
                                           ("2024-01-01 00:06", None), ("2024-01-01 00:09", 1.0)]


def test_origin_is_midnight_of_first_day(spark):
    assert _epochs(spark, [("2024-01-02 00:10:00", 1.0), ("2024-01-02 00:15:00", 2.0)], "7min") == [
        ("2024-01-02 00:07", 1.0), ("2024-01-02 00:14", 2.0)]
    assert _epochs(spark, [("2024-01-02 10:00:00", 1.0), ("2024-01-04 00:00:00", 2.0)], "2D") == [
        ("2024-01-02 00:00", 1.0), ("2024-01-04 00:00", 2.0)]


@pytest.mark.parametrize("binsize,want", [
    ("W", [("2024-01-07", 1.5), ("2024-01-14", 4.0), ("2024-01-21", None), ("2024-01-28", None), ("2024-02-04", 12.0)]),
    ("2W", [("2024-01-07", 1.5), ("2024-01-21", 4.0), ("2024-02-04", 12.0)]),
    ("MS", [("2024-01-01", 3.75), ("2024-02-01", 16.0)]),
    ("ME", [("2024-01-31", 3.75), ("2024-02-29", 16.0)]),
    ("2ME", [("2024-01-31", 3.75), ("2024-03-31", 16.0)]),
    ("QS", [("2024-01-01", 6.2)]),
    ("YE", [("2024-12-31", 6.2)]),
])
def test_calendar_rules(spark, binsize, want):
    got = [(t[:10], v) for t, v in _epochs(spark, CALENDAR, binsize)]
    assert got == want


def test_business_days(spark):
    got = [(t[:10], v) for t, v in _epochs(spark, CALENDAR, "B")]
    assert got[:3] == [("2024-01-05", 1.5), ("2024-01-08", 4.0), ("2024-01-09", None)]
    assert ("2024-01-13", None) not in got and len(got) == 20


def test_infinities_and_all_null_bins(spark):
    pairs = [("2024-01-01 00:00:00", float("inf")), ("2024-01-01 00:01:00", float("-inf")),
             ("2024-01-01 00:03:00", float("inf")), ("2024-01-01 00:06:00", None)]
    assert _epochs(spark, pairs, "3T") == [("2024-01-01 00:00", None), ("2024-01-01 00:03", math.inf),
                                           ("2024-01-01 00:06", None)]


def test_occupied_only_without_fill(spark):
    pairs = [("2024-01-01 00:00:00", 1.0), ("2024-01-01 01:00:00", 2.0)]
    assert _epochs(spark, pairs, "3T", fill=False) == [("2024-01-01 00:00", 1.0), ("2024-01-01 01:00", 2.0)]


def test_long_gap_is_filled_in_chunks(spark):
    pairs = [("2024-01-01 00:00:00", 1.0), ("2024-12-31 00:00:00", 2.0)]
    out = epoch_means(_rows(spark, pairs), "1min", value_cols=["Ax"])
    assert out.count() == 365 * 1440 + 1  # 2024-01-01 to 2024-12-31 is 365 days


def test_gaps(spark):
    pairs = [("2024-01-01 00:00:00", 1.0), ("2024-01-01 00:10:00", None), ("2024-01-01 00:13:00", 1.0)]
    got = epoch_gaps(_rows(spark, pairs).withColumnRenamed("Ax", "v"), "3T").collect()
    assert [(r.gap_start.strftime("%H:%M"), r.gap_end.strftime("%H:%M"), r.empty_bins) for r in got] == [
        ("00:03", "00:06", 2)]


def _sine(spark, amplitude):
    n = 6000
    t = np.arange(n) / 100.0
    ax = amplitude * np.sin(2 * np.pi * 2 * t)
    rows = [(1, i, int(i * 10_000), float(ax[i]), 0.0, 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "recording_id long, sample_idx long, t_us long, Ax double, Ay double, Az double")


@pytest.mark.parametrize("amplitude,apply_filter,want", [
    (0.5, False, (0.059839, 0.059839)), (0.5, True, (0.0, 0.0)),
    (3.0, False, (1.224098, 1.224098)), (3.0, True, (1.012850, 1.016905)),
])
def test_whole_preprocessing_on_a_sine(spark, amplitude, apply_filter, want):
    out = preprocess(_sine(spark, amplitude), binsize="30S", apply_filter=apply_filter).orderBy("Time").collect()
    assert len(out) == 2
    assert abs(out[0].SVM - want[0]) < 1e-6 and abs(out[1].SVM - want[1]) < 1e-6


def test_preprocess_checks_settings_before_work(spark):
    df = _sine(spark, 1.0)
    with pytest.raises(ValueError):
        preprocess(df, high_cutoff=50.0)
    with pytest.raises(ValueError):
        preprocess(df, binsize="abc", apply_filter=False)


def test_results_do_not_depend_on_partitioning(spark):
    df = _sine(spark, 3.0)
    a = sorted(preprocess(df, binsize="30S").collect())
    b = sorted(preprocess(df.repartition(7), binsize="30S").collect())
    assert [r.Time for r in a] == [r.Time for r in b]
    assert all(abs(x.SVM - y.SVM) < 1e-12 for x, y in zip(a, b))
