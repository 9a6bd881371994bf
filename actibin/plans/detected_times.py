"""Preprocess recordings whose time formats differ and are not declared.

Devices write times as ISO text, as month-first text or as counts of nanoseconds.  A recording's first
time, in sample order, sets its format.  A later time in another format would be misread, so
such a recording is rejected and reported with the first time that does not fit.

Only one small row per recording and format leaves the tasks that read the samples, so a
recording of any length is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import wall_micros_from_nanos, wall_micros_from_pattern, wall_micros_from_text
from ..operators.ordering import join_by_block
from .preprocess import preprocess

# What the texts of each format look like.
FORMATS = {
    "iso": r"^\s*\d{4}-\d{2}-\d{2}[ T].*$",
    "month_first": r"^\s*\d{2}/\d{2}/\d{4} .*$",
    "nanoseconds": r"^\s*-?\d+\s*$",
}


def time_format(text: Column) -> Column:
    """The format that a time text is written in, ``other`` for none of those known; null for null."""
    found = F.when(text.isNull(), None)
    for name, pattern in FORMATS.items():
        found = found.when(text.rlike(pattern), name)
    return found.otherwise("other")


def wall_micros_of_any_format(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the wall micros of a time text in the format that it is written in."""
    df = df.withColumn("_format", time_format(F.col(text))).withColumn(
        "_nanos", F.when(F.col("_format") == "nanoseconds", F.btrim(text).try_cast("long")))
    fraction = F.regexp_extract(text, r"\.(\d{1,6})\s*$", 1)
    whole = wall_micros_from_pattern(F.regexp_replace(text, r"\.\d{1,6}\s*$", ""), "MM/dd/yyyy HH:mm:ss")
    month_first = whole + F.rpad(fraction, 6, "0").cast("long")
    micros = F.when(F.col("_format") == "iso", wall_micros_from_text(F.col(text))).when(
        F.col("_format") == "month_first", month_first).when(
        F.col("_format") == "nanoseconds", wall_micros_from_nanos(F.col("_nanos")))
    return df.withColumn(out, micros).drop("_format", "_nanos")


def detect_formats(rows: DataFrame, text: str, *, keys: Sequence[str] = ("recording_id",), position: str = "sample_idx") -> DataFrame:
    """Per recording: ``format`` of its first time, and the place and text of the first time in
    another one (``odd_position``, ``odd_text``; null when all agree).  Recordings without any time have
    a null format."""
    keys = list(keys)
    firsts = rows.select(*keys, position, F.col(text).alias("text")).withColumn("format", time_format(F.col("text"))).groupBy(
        *keys, "format").agg(F.min(F.struct(F.col(position).alias("position"), "text")).alias("first"))
    known = F.when(F.col("format").isNotNull(), F.struct("first.position", "first.text", "format"))
    found = F.sort_array(F.collect_list(known))  # at most one of each format
    return firsts.groupBy(*keys).agg(found.alias("found")).select(
        *keys, F.get("found", F.lit(0))["format"].alias("format"), F.get("found", F.lit(1))["position"].alias("odd_position"),
        F.get("found", F.lit(1))["text"].alias("odd_text"))


def preprocess_detected(rows: DataFrame, text: str, out: str, *, keys: Sequence[str] = ("recording_id",), position: str = "sample_idx",
                        **settings) -> DataFrame:
    """:func:`~actibin.plans.preprocess.preprocess` of ``rows`` whose times are texts of unknown format.

    Writes the formats under ``out/formats`` and the rejected recordings, with the first time that
    does not fit, under ``out/rejected``.
    """
    spark = rows.sparkSession
    detect_formats(rows, text, keys=keys, position=position).write.mode("overwrite").parquet(f"{out}/formats")
    formats = spark.read.parquet(f"{out}/formats")
    formats.where("odd_position is not null").write.mode("overwrite").parquet(f"{out}/rejected")
    accepted = join_by_block(rows, formats.where("odd_position is null").select(*keys), keys, position)
    return preprocess(wall_micros_of_any_format(accepted, text, "t_us"), keys=keys, position=position, **settings)
