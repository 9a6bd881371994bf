"""Jobs against SQL (DuckDB) stating their results, over the same tables at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from actibin import jobs
from actibin.oracle import oracle_queries
from frames import assert_same_rows, to_pandas

TABLES = ["samples", "recordings", "settings", "raw_lines", "events"]

KEYS = {
    "parse_sample_time": ["recording_id", "sample_idx"],
    "sample_svm": ["recording_id", "sample_idx"],
    "sample_quality_report": ["recording_id"],
    "filter_dropout_onset": ["recording_id", "axis"],
    "validate_settings": ["profile_id"],
    "epoch_gaps": ["recording_id", "gap_start"],
    "csv_file_check": ["path"],
    "check_manifest": ["recording_id"],
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, sf001, name):
    got = to_pandas(getattr(jobs, name)(spark, sf001))
    want = duck(sf001, oracle_queries()[name])
    assert_same_rows(got, want, KEYS.get(name, ["recording_id", "Time"]))
