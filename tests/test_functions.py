"""Time parsing, signal vector magnitude and bin-size rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from actibin.functions.binsize import binsize_problem, parse_binsize
from actibin.functions.magnitude import svm
from actibin.functions.timeparse import parse_time, wall_micros_from_text
from actibin.functions.settings import settings_problem


TIME_CASES = [
    ("2024-03-05 14:02:11.370", "2024-03-05 14:02:11.370"),
    ("2024-03-05T14:02:11.370", "2024-03-05 14:02:11.370"),
    ("2024-03-09T06:47:13.304+01:00", "2024-03-09 06:47:13.304"),
    ("2024-03-09T06:47:13.304-05:00", "2024-03-09 06:47:13.304"),
    ("2024-03-05T14:02:11Z", "2024-03-05 14:02:11"),
    ("  2024-03-05 14:02:11.5\t", "2024-03-05 14:02:11.5"),
    ("2024-03-10 02:30:00.123456", "2024-03-10 02:30:00.123456"),
    ("", None), ("NaT", None), ("0000-00-00 00:00:00.000", None), ("--:--:--", None), (None, None),
    ("2024-02-30 00:00:00", None), ("2024-03-05 24:00:00", None), ("2024-3-5 00:00:00", None),
    ("2024-03-05", None), ("2024-03-05 14:02:11.1234567", None), ("2024-03-05 14:02", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_parse_time_is_wall_clock_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
        got = [r[0] for r in df.select(parse_time(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    for (text, want), g in zip(TIME_CASES, got):
        if want is None:
            assert g is None, text
        else:
            assert g == want.rstrip("0").rstrip(".") if "." in want else g == want, (text, g)


def test_wall_micros_values(spark):
    df = spark.createDataFrame([("1970-01-01 00:00:01.5",), ("2024-03-10 02:30:00.123",)], "t string")
    got = [r[0] for r in df.select(wall_micros_from_text(F.col("t"))).collect()]
    assert got == [1_500_000, 1_710_037_800_123_000]


def test_svm_cases(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0.0, 0.0, 1.0), (0.0, 0.0, 0.5), (3.0, 4.0, 0.0), (-1.0, -2.0, -2.0), (None, 0.0, 2.0),
            (nan, 0.0, 2.0), (inf, 0.0, 0.0), (-inf, inf, 0.0), (inf, nan, 0.0)]
    df = spark.createDataFrame(rows, "ax double, ay double, az double")
    got = [r[0] for r in df.select(svm("ax", "ay", "az")).collect()]
    assert got[:4] == [0.0, 0.0, 4.0, 2.0]
    assert got[4] is None and got[5] is None
    assert got[6] == inf and got[7] == inf
    assert got[8] is None


@pytest.mark.parametrize("binsize,kind,width", [
    ("3T", "fixed", 180_000_000), ("30S", "fixed", 30_000_000), ("1min", "fixed", 60_000_000),
    ("1h30min", "fixed", 5_400_000_000), ("1.5min", "fixed", 90_000_000), ("500ms", "fixed", 500_000),
    ("2D", "fixed", 2 * 86_400_000_000), ("10us", "fixed", 10), ("h", "fixed", 3_600_000_000),
])
def test_fixed_rules(binsize, kind, width):
    r = parse_binsize(binsize)
    assert (r.kind, r.width_us) == (kind, width)


def test_origin_needed_only_when_width_does_not_divide_a_day():
    assert not parse_binsize("3T").needs_origin
    assert not parse_binsize("1h30min").needs_origin
    assert parse_binsize("7min").needs_origin
    assert parse_binsize("7h").needs_origin
    assert parse_binsize("2D").needs_origin
    assert not parse_binsize("W").needs_origin
    assert parse_binsize("2W").needs_origin


@pytest.mark.parametrize("binsize", ["W", "W-MON", "2W", "MS", "ME", "M", "QS", "QE", "Q", "YS", "YE", "Y", "B", "3ME"])
def test_calendar_rules_valid(binsize):
    assert binsize_problem(binsize) is None


@pytest.mark.parametrize("binsize,problem", [
    (None, "missing_binsize"), ("", "missing_binsize"), ("abc", "bad_binsize"), ("5", "bad_binsize"),
    ("0s", "bad_binsize"), ("0W", "bad_binsize"), ("1.5W", "bad_binsize"), ("3m", "bad_binsize"),
    ("W-FOO", "bad_binsize"), ("3 T", "bad_binsize"),
])
def test_bad_binsizes(binsize, problem):
    assert binsize_problem(binsize) == problem


@pytest.mark.parametrize("settings, problem", [
    (("3T", True, 100.0, 0.5, 20.0), None), (("", True, 100.0, 0.5, 20.0), "missing_binsize"),
    (("abc", True, 100.0, 0.5, 20.0), "bad_binsize"), (("5", False, 100.0, 0.5, 20.0), "bad_binsize"),
    (("0s", True, 100.0, 0.5, 20.0), "bad_binsize"), (("3T", None, 100.0, 0.5, 20.0), "missing_filter_flag"),
    (("3T", True, 0.0, 0.5, 20.0), "bad_rate"), (("3T", False, math.inf, 0.5, 20.0), "bad_rate"),
    (("3T", True, 100.0, 0.0, 20.0), "bad_cutoff"), (("3T", True, 100.0, 0.5, -1.0), "bad_cutoff"),
    (("3T", True, 100.0, math.nan, 20.0), "bad_cutoff"), (("3T", True, 100.0, 20.0, 20.0), "cutoff_order"),
    (("3T", True, 100.0, 0.5, 50.0), "above_nyquist"), (("3T", False, 100.0, 0.5, 50.0), None),
])
def test_settings_problems(settings, problem):
    assert settings_problem(*settings) == problem


@pytest.mark.parametrize("binsize", ["0h30min", "1h0s", "0.0min"])
def test_every_count_of_a_bin_size_must_be_positive(binsize):
    assert binsize_problem(binsize) == "bad_binsize"
