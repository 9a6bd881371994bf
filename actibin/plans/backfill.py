"""Keep epochs right while ever earlier samples arrive.

Bins of a width that does not divide a day, and bins of several weeks or months, are counted from a
recording's first day or period.  When samples of an earlier one arrive, its stored bins may all
shift.  So what is kept of the samples is their sums per small cell of time, which never shift:

1. A batch's samples are added up per recording and cell and stored under the batch's name.
2. The cells of the recordings that the batch touched are folded into bins anew, counted from
   their present first day, and replace those recordings' rows in the table in one commit.

A batch that was stopped writes the same cells again, so nothing is counted twice.  A cell
holds thousands of samples, so what a batch reads again is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binsize import cell_width
from ..functions.timeparse import MICROS_PER_DAY
from ..operators.epochs import VALUE_COLUMNS, epochs_of_sums, floor_div, value_sums
from ..session import checkpoint_root
from ..sources.bucket_table import BUCKETS, bucket_of
from ..sources.epoch_csv import path_exists, touch
from .incremental import replace_recordings, touched_buckets

KEY = ["recording_id"]


def add_batch(spark: SparkSession, batch: DataFrame, name: str, state: str, table: str, binsizes: Sequence[str]) -> None:
    """Bring ``table`` (recording_id, binsize, Time and means) up to date with a batch of timed
    samples (recording_id, t_us, Ax, Ay, Az, SVM).  A sample may be in one batch only; a batch given
    again under the same ``name`` replaces itself."""
    width = cell_width(binsizes)
    cells = batch.where(F.col("t_us").isNotNull()).groupBy(*KEY, (floor_div(F.col("t_us"), width) * width).alias("t_us")).agg(
        *value_sums(VALUE_COLUMNS))
    own = f"{state}/cells/_batch={name}"
    cells.withColumn("_bucket", bucket_of(KEY)).repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(own)
    if not any(path_exists(spark, f"{own}/_bucket={b}") for b in range(BUCKETS)):
        return  # no timed sample
    touched = spark.read.parquet(own).select(*KEY).distinct().checkpoint()
    stored = spark.read.parquet(f"{state}/cells").where(F.col("_bucket").isin(touched_buckets(touched, KEY)))
    sums = stored.join(touched, KEY).drop("_batch", "_bucket").checkpoint()
    fresh = None
    for binsize in binsizes:
        epochs = epochs_of_sums(sums, binsize, keys=KEY).withColumn("binsize", F.lit(binsize))
        fresh = epochs if fresh is None else fresh.unionByName(epochs)
    replace_recordings(spark, table, fresh, touched, keys=KEY)


def backfill(spark: SparkSession, samples: DataFrame, table: str, binsizes: Sequence[str]) -> list[str]:
    """Load distinct timed samples into ``table`` day by day, the latest day first.

    A marker per day records its commit, so a restart goes on with the first day not yet
    committed.  Returns the days loaded now.
    """
    checkpoint_root(spark)
    archive = f"{table}_archive"
    if not path_exists(spark, f"{archive}/_SUCCESS"):
        day = F.date_from_unix_date(floor_div(F.col("t_us"), MICROS_PER_DAY).cast("int")).cast("string")
        samples.where(F.col("t_us").isNotNull()).select(*KEY, "t_us", *VALUE_COLUMNS, day.alias("_day")).write.mode("overwrite").partitionBy(
            "_day").parquet(archive)
    stored = spark.read.schema("recording_id long, t_us long, Ax double, Ay double, Az double, SVM double, _day string").parquet(archive)
    loaded = []
    for (day,) in stored.select("_day").distinct().orderBy(F.desc("_day")).collect():  # one row per day
        marker = f"{table}_commits/{day}"
        if not path_exists(spark, marker):
            add_batch(spark, stored.where(F.col("_day") == day), day, f"{table}_state", table, binsizes)
            touch(spark, marker)
            loaded.append(day)
    return loaded
