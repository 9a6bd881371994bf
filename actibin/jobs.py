"""Ready-made jobs over a data folder of the input tables.

Each function takes a Spark session and a folder holding ``samples``,
``recordings``, ``settings`` and ``raw_lines`` (one Parquet file or folder
each) and returns a DataFrame.  They are thin compositions of the library's
operators; see each module for the plan and its scaling behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.magnitude import svm
from .functions.timeparse import ntz_from_wall_micros
from .operators import quality
from .operators.bandpass import bandpass
from .plans import compare
from .plans import manifest as manifest_plan
from .plans.backfill import backfill
from .plans.block_incremental import upsert_by_block
from .plans.by_profile import by_profile_job
from .plans.files import csv_samples, preprocess_files_job
from .plans.incremental import read_table_rows
from .plans.preprocess import preprocess_samples, sample_rows
from .session import run_folder
from .sources import csv_lines
from .sources.epoch_csv import read_epoch_csv, write_epoch_csv
from .sources.samples import (
    distinct_samples,
    ingest,
    ingest_job,
    read_with_part,
    timed_samples,
    with_time,
    write_clean_samples,
)
from .sources.tables import read_table

EPOCH_COLUMNS = ["recording_id", "Time", "Ax", "Ay", "Az", "SVM"]


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "samples")


# ---- settings, manifest and files -------------------------------------------------------


def validate_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Each processing profile with whether it is valid and, if not, the first failing check."""
    return manifest_plan.validate_settings(read_table(spark, folder, "settings"))


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each manifest recording's effective settings and whether it can run,
    written (with a report of those that cannot) and read back."""
    paths = manifest_plan.manifest_job(
        read_table(spark, folder, "recordings"), read_table(spark, folder, "settings"),
        _samples(spark, folder), read_table(spark, folder, "raw_lines"), run_folder(spark, "manifest"),
    )
    return spark.read.parquet(paths["status"]).select("recording_id", "status", "binsize", "apply_filter", "sample_rate",
                         "low_cutoff", "high_cutoff")


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw CSV file: header, blank, short and long lines, missing tokens, line ends,
    readability; written (with a report of unreadable files) and read back."""
    paths = csv_lines.file_check_job(read_table(spark, folder, "raw_lines"), read_table(spark, folder, "recordings"),
                                     run_folder(spark, "csv-check"))
    return spark.read.parquet(paths["files"]).drop("reason")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed samples of the readable raw CSV files, numbered in line order,
    written as a table (with a report of unreadable files) and read back."""
    paths = csv_lines.scan_job(read_table(spark, folder, "raw_lines"), read_table(spark, folder, "recordings"),
                               run_folder(spark, "csv-scan"))
    return spark.read.parquet(paths["samples"])


# ---- samples --------------------------------------------------------------------------------


def ingest_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct uploaded samples with the device time parsed, written as the
    clean sample table (with quarantine and orphan reports) and read back."""
    paths = ingest_job(_samples(spark, folder), read_table(spark, folder, "recordings"), run_folder(spark, "ingest"))
    return spark.read.parquet(paths["clean"])


def ingest_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sample table after a first run and a rerun, with the stored file
    of each row: shows its order, and that a rerun replaces it."""
    path = f"{run_folder(spark, 'clean-table')}/clean"
    for _ in range(2):
        write_clean_samples(ingest(_samples(spark, folder)), path)
    return read_with_part(spark, path)


def parse_sample_time(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock time of each distinct sample (null when the text is not a valid time)."""
    d = with_time(distinct_samples(_samples(spark, folder), ["time_text"]))
    return d.select("recording_id", "sample_idx", "Time")


def sample_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Signal vector magnitude of every distinct sample."""
    return timed_samples(_samples(spark, folder)).select("recording_id", "sample_idx", "Time", "SVM")


def sample_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-recording data quality of the uploaded samples, written as a table and read back."""
    report = quality.sample_quality(_samples(spark, folder), read_table(spark, folder, "recordings"))
    return quality.write_sample_quality(report, run_folder(spark, "quality"))


def filter_dropout_onset(spark: SparkSession, folder: str) -> DataFrame:
    """First missing or non-finite value per recording and axis, and the samples it blanks."""
    return quality.dropout_onset(_samples(spark, folder))


# ---- unfiltered epochs ----------------------------------------------------------------------


def _raw_epochs(spark: SparkSession, folder: str, binsize: str, fill: bool = True) -> DataFrame:
    return preprocess_samples(_samples(spark, folder), binsize=binsize, apply_filter=False, fill=fill).select(*EPOCH_COLUMNS)


def epoch_fixed_7min(spark: SparkSession, folder: str) -> DataFrame:
    """7-minute means from each recording's first midnight; occupied bins only."""
    return _raw_epochs(spark, folder, "7min", fill=False)


def epoch_500ms(spark: SparkSession, folder: str) -> DataFrame:
    """500-millisecond means; occupied bins only."""
    return _raw_epochs(spark, folder, "500ms", fill=False)


def epoch_fill_6h(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour means with empty bins kept."""
    return _raw_epochs(spark, folder, "6h")


def epoch_compound_90min(spark: SparkSession, folder: str) -> DataFrame:
    """Means per 1h30min with empty bins kept."""
    return _raw_epochs(spark, folder, "1h30min")


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means with empty days kept."""
    return _raw_epochs(spark, folder, "1D")


def epoch_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly means for weeks ending Sunday, empty weeks kept."""
    return _raw_epochs(spark, folder, "W")


def epoch_weekly_monday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly means for weeks ending Monday, empty weeks kept."""
    return _raw_epochs(spark, folder, "W-MON")


def epoch_quarter_start(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly means labelled by the quarter's first day, empty quarters kept."""
    return _raw_epochs(spark, folder, "QS")


def epoch_two_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Two-week means ending on Sundays, anchored at each recording's first week."""
    return _raw_epochs(spark, folder, "2W")


def epoch_month_start(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means labelled by the month's first day."""
    return _raw_epochs(spark, folder, "MS")


def epoch_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means labelled by the month's last day."""
    return _raw_epochs(spark, folder, "ME")


def epoch_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Business-day means; weekend rows join the Friday before."""
    return _raw_epochs(spark, folder, "B")


def preprocess_table_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """3-minute means of raw axes and per-sample SVM, empty bins kept."""
    return preprocess_samples(_samples(spark, folder), binsize="3T", apply_filter=False).select(*EPOCH_COLUMNS)


def epoch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty 3-minute bins between each recording's first and last data."""
    return quality.epoch_gaps(sample_rows(_samples(spark, folder)), "3T")


# ---- filtered -------------------------------------------------------------------------------


def bandpass_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Default band-pass (order 4, 0.5-20 Hz at 100 Hz) of each axis in sample order."""
    s = _samples(spark, folder)
    return bandpass(s, ["ax", "ay", "az"], outputs=["Ax", "Ay", "Az"])


def bandpass_single_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Band-pass of az alone, order 2, 0.25-12 Hz at 100 Hz."""
    s = _samples(spark, folder)
    return bandpass(s, ["az"], low=0.25, high=12.0, sample_rate=100.0, order=2, outputs=["az_filtered"])


def sample_svm_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Band-passed axes of every sample and their SVM."""
    rows = sample_rows(_samples(spark, folder))
    f = bandpass(rows, ["Ax", "Ay", "Az"], carry=["t_us"])
    return f.select("recording_id", "sample_idx", ntz_from_wall_micros(F.col("t_us")).alias("Time"),
                    "Ax", "Ay", "Az", svm("Ax", "Ay", "Az").alias("SVM"))


def preprocess_table(spark: SparkSession, folder: str) -> DataFrame:
    """Default preprocessing: band-passed 3-minute epochs, empty bins kept."""
    return preprocess_samples(_samples(spark, folder)).select(*EPOCH_COLUMNS)


def epoch_hourly_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means of band-passed axes and their SVM."""
    return preprocess_samples(_samples(spark, folder), binsize="1h").select(*EPOCH_COLUMNS)


def epoch_30s_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """30-second means of band-passed axes and their SVM."""
    return preprocess_samples(_samples(spark, folder), binsize="30S").select(*EPOCH_COLUMNS)


def activity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Time and SVM of the default epochs per recording, in time order."""
    ep = preprocess_samples(_samples(spark, folder))
    return ep.select("recording_id", "Time", "SVM").orderBy("recording_id", "Time")



# ---- per-profile processing, files, exports and incremental upkeep --------------------------


def preprocess_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Epochs of each table-delivered manifest recording under its own profile,
    written (with the rejected recordings) and read back."""
    status = manifest_plan.check_manifest(
        read_table(spark, folder, "recordings"), read_table(spark, folder, "settings"), _samples(spark, folder), None)
    return by_profile_job(sample_rows(_samples(spark, folder)), status, run_folder(spark, "by-profile"))


def compare_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of every table-delivered recording under every profile that suits it."""
    return compare.compare_profiles(sample_rows(_samples(spark, folder)), read_table(spark, folder, "recordings"),
                                    read_table(spark, folder, "settings"), run_folder(spark, "profiles"))


def filter_band_check(spark: SparkSession, folder: str) -> DataFrame:
    """The band that the filter really passes, by each device's measured sample rate."""
    recordings, lines = read_table(spark, folder, "recordings"), read_table(spark, folder, "raw_lines")
    status = manifest_plan.check_manifest(recordings, read_table(spark, folder, "settings"), _samples(spark, folder), lines)
    columns = ["recording_id", "source_kind", "sample_idx", "t_us"]
    rows = sample_rows(_samples(spark, folder)).withColumn("source_kind", F.lit("table")).select(*columns).unionByName(
        csv_samples(lines, recordings).withColumn("source_kind", F.lit("csv")).select(*columns))
    return quality.band_check(status, quality.device_rate(rows, keys=["recording_id", "source_kind"]))


def preprocess_files(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch CSV per manifest CSV recording, written and read back."""
    out = run_folder(spark, "epoch-files")
    preprocess_files_job(read_table(spark, folder, "recordings"), read_table(spark, folder, "settings"),
                         read_table(spark, folder, "raw_lines"), out)
    return read_epoch_csv(spark, out)


def export_epochs_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Default epochs written as one CSV per recording and read back."""
    out = run_folder(spark, "epoch-export")
    write_epoch_csv(preprocess_samples(_samples(spark, folder)), out, made_from=[_samples(spark, folder)])
    return read_epoch_csv(spark, out)


def upsert_epochs_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Default epochs kept current batch by batch (one per received hour), each
    batch re-filtering only the blocks it touches; the final stored table."""
    table = run_folder(spark, "epochs-upsert")
    upsert_by_block(spark, _samples(spark, folder), table)
    return read_table_rows(spark, table).select(*EPOCH_COLUMNS)


def backfill_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """7-minute and two-week epochs kept right while an archive is loaded, newest day first."""
    table = run_folder(spark, "epochs-backfill")
    backfill(spark, timed_samples(_samples(spark, folder)), table, ["7min", "2W"])
    return read_table_rows(spark, table).select("recording_id", "binsize", *EPOCH_COLUMNS[1:])


def subject_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily activity per wearer over all their recordings.

    Subject codes are compared after trimming and upper-casing.  Per subject
    and calendar date: the mean raw axes and per-sample SVM over every
    distinct timed sample of the subject's recordings, how many samples and
    recordings contributed, and the share of samples with a missing SVM.
    Samples of recordings missing from the manifest are left out.
    """
    subjects = read_table(spark, folder, "recordings").select(
        "recording_id", F.upper(F.btrim(F.col("subject_code"))).alias("subject_code"))
    s = timed_samples(_samples(spark, folder))
    values = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("Ax", "Ay", "Az", "SVM")}
    # Days of a recording first, so that only these few rows meet the manifest.
    days = s.groupBy("recording_id", F.to_date(F.col("Time")).alias("date")).agg(
        F.count(F.lit(1)).alias("samples"), F.count(F.when(F.col("SVM").isNull(), 1)).alias("_missing"),
        *[F.sum(v).alias(f"_sum_{c}") for c, v in values.items()], *[F.count(v).alias(f"_n_{c}") for c, v in values.items()])
    return days.where(F.col("date").isNotNull()).join(subjects, "recording_id").groupBy("subject_code", "date").agg(
        *[F.nullif(F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")), F.lit(float("nan"))).alias(c) for c in values],
        F.sum("samples").alias("samples"), F.count(F.lit(1)).alias("recordings"),
        (F.sum("_missing") / F.sum("samples")).alias("missing_share"),
    )
