"""Uploaded samples: distinct samples, parsed times and the clean sample table.

Upload blocks are sometimes stored twice; rows that share
``(recording_id, sample_idx)`` are copies of one sample and count once.
De-duplication hashes on both columns, so even a recording holding a large
share of all rows is spread evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.magnitude import svm
from ..functions.timeparse import ntz_from_wall_micros, wall_micros_from_text, with_parsed_time

SAMPLE_KEY = ["recording_id", "sample_idx"]


def distinct_samples(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(recording_id, sample_idx)``; ``columns`` prunes first.

    Copies of a sample are identical in every column, so whole projected
    rows are de-duplicated: the grouping keys then carry all values and the
    aggregation stays a hash aggregation with partial (map-side) merging.
    """
    cols = columns or samples.columns
    keep = SAMPLE_KEY + [c for c in cols if c not in SAMPLE_KEY]
    return samples.select(*keep).dropDuplicates()


def with_time(df: DataFrame, text: str = "time_text") -> DataFrame:
    """Add ``Time`` (TIMESTAMP_NTZ) and ``t_us`` (wall micros) parsed from ``text``."""
    return with_parsed_time(df, text)


def ingest(samples: DataFrame) -> DataFrame:
    """The clean sample table: distinct samples with ``Time`` parsed.

    Values are not corrected and rows are not reordered; rows with a null or
    unparseable time stay, since they still feed the band-pass filter.
    """
    d = with_time(distinct_samples(samples))
    return d.select("recording_id", "sample_idx", "time_text", "Time", "ax", "ay", "az", "received_at")


def timed_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples as ``recording_id, sample_idx, t_us, Time, Ax, Ay, Az, SVM``
    with the raw axes and the per-sample magnitude.

    Copies are merged by a hash aggregation on ``(recording_id, sample_idx)``
    that also parses the time, so the shuffle carries a long instead of the
    text; as the values are aggregate results, later filters stay above it
    instead of re-evaluating the parser.
    """
    d = samples.groupBy(*SAMPLE_KEY).agg(
        F.max(wall_micros_from_text(F.col("time_text"))).alias("t_us"),
        F.max("ax").alias("Ax"), F.max("ay").alias("Ay"), F.max("az").alias("Az"),
    )
    return d.select(
        "recording_id", "sample_idx", "t_us", ntz_from_wall_micros(F.col("t_us")).alias("Time"),
        "Ax", "Ay", "Az", svm("Ax", "Ay", "Az").alias("SVM"),
    )


def quarantine(clean: DataFrame) -> DataFrame:
    """Rows whose time text is present but not a valid time."""
    return clean.where(F.col("time_text").isNotNull() & F.col("Time").isNull())


def orphan_recordings(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """Recording ids of samples that have no manifest entry, with their row counts."""
    counts = samples.groupBy("recording_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(recordings.select("recording_id"), "recording_id", "left_anti")


def write_clean_samples(clean: DataFrame, path: str) -> None:
    """Write the clean table laid out by recording and sample order.

    Range partitioning on ``(recording_id, sample_idx)`` keeps each
    recording's rows together and sorted, and splits a very long recording
    over several files instead of one.  Adaptive execution joins small
    neighbouring ranges, so the number of files follows the data.  Overwrite
    makes a rerun replace the table rather than add to it.
    """
    (clean.repartitionByRange("recording_id", "sample_idx")
     .sortWithinPartitions("recording_id", "sample_idx")
     .write.mode("overwrite").parquet(path))


def read_with_part(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table with ``part``, the number of the file that holds each
    row: 0, 1, ... in the order of the files' first samples."""
    stored = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_name"))
    firsts = stored.groupBy("_file").agg(F.min(F.struct(*SAMPLE_KEY)).alias("_first"))
    # The only window over everything: one row per file.
    parts = firsts.select("_file", (F.row_number().over(Window.orderBy("_first")) - 1).cast("bigint").alias("part"))
    return stored.join(parts, "_file").drop("_file")


def ingest_job(samples: DataFrame, recordings: DataFrame, out: str) -> dict[str, str]:
    """Write the clean sample table, the quarantine of bad time texts and the
    list of recordings missing from the manifest under ``out``."""
    clean = ingest(samples)
    paths = {
        "clean": f"{out}/clean",
        "quarantine": f"{out}/quarantine",
        "orphans": f"{out}/orphans",
    }
    write_clean_samples(clean, paths["clean"])
    stored = clean.sparkSession.read.parquet(paths["clean"])
    quarantine(stored).write.mode("overwrite").parquet(paths["quarantine"])
    orphan_recordings(stored, recordings).write.mode("overwrite").parquet(paths["orphans"])
    return paths
