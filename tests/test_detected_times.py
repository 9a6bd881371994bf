"""Time formats found per recording, without a declaration."""

from __future__ import annotations

from actibin.plans.detected_times import detect_formats, preprocess_detected, wall_micros_of_any_format

TIMES = {
    1: ["2024-03-05 00:00:01.5", None, "2024-03-05T00:00:02.000+01:00"],
    2: [None, "01/02/2024 00:00:01.000500", "01/02/2024 00:03:00"],
    3: ["1700000000", "-1"],
    4: ["2024-03-05 00:00:01", "1700000000", "01/02/2024 00:00:01", "2024-03-05 00:00:02"],
    5: [None, None],
    6: ["soon", "2024-03-05 00:00:01"],
}
ROWS = [(rec, place, text, 3.0, 0.0, 0.0) for rec, times in TIMES.items() for place, text in enumerate(times)]
SCHEMA = "recording_id long, sample_idx long, time string, Ax double, Ay double, Az double"


def test_first_time_sets_the_format_and_others_must_follow(spark, tmp_path):
    rows = spark.createDataFrame(ROWS[::-1], SCHEMA).repartition(4)
    found = {r.recording_id: tuple(r)[1:] for r in detect_formats(rows, "time").collect()}
    assert found == {1: ("iso", None, None), 2: ("month_first", None, None), 3: ("nanoseconds", None, None),
                     4: ("iso", 1, "1700000000"), 5: (None, None, None), 6: ("other", 1, "2024-03-05 00:00:01")}
    epochs = preprocess_detected(rows, "time", str(tmp_path), apply_filter=False, fill=False).collect()
    assert sorted((r.recording_id, str(r.Time)) for r in epochs) == [
        (1, "2024-03-05 00:00:00"), (2, "2024-01-02 00:00:00"), (2, "2024-01-02 00:03:00"), (3, "1969-12-31 23:57:00"), (3, "1970-01-01 00:00:00")]
    assert {r.recording_id for r in spark.read.parquet(f"{tmp_path}/rejected").collect()} == {4, 6}


def test_times_of_every_format(spark):
    got = {r.time: r.t_us for r in wall_micros_of_any_format(spark.createDataFrame(ROWS, SCHEMA), "time", "t_us").collect()}
    assert got["1700000000"] == 1_700_000 and got["-1"] == -1 and got["soon"] is None
    assert got["01/02/2024 00:00:01.000500"] == got["01/02/2024 00:00:01"] + 500
