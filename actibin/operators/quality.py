"""Data-quality summaries of uploaded samples: per-recording report, dropout onsets, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.magnitude import is_finite
from ..functions.timeparse import MICROS_PER_SECOND
from ..sources.samples import distinct_samples, with_time
from .epochs import occupied_bins, with_label
from .ordering import BLOCK, join_by_block, order_block

AXES = ("ax", "ay", "az")


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(c)


def _infinite(c: str):
    return F.abs(F.col(c)) == F.lit(float("inf"))


def sample_quality(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """One row per recording id in ``samples``: repeated uploads, lost samples,
    missing or bad times and values, time range and whether the manifest has it.

    Row counts come from a partial aggregate of the raw rows; the rest from
    the distinct samples.  Both are one row per recording before they meet.
    """
    raw = samples.groupBy("recording_id").agg(F.count(F.lit(1)).alias("rows"))
    d = with_time(distinct_samples(samples, ["time_text", *AXES]))
    dist = d.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("distinct_samples"),
        F.min("sample_idx").alias("_lo"), F.max("sample_idx").alias("_hi"),
        F.count(F.when(F.col("Time").isNull(), 1)).alias("missing_time"),
        F.count(F.when(F.col("Time").isNull() & F.col("time_text").isNotNull(), 1)).alias("bad_time"),
        *[F.count(F.when(_missing(a), 1)).alias(f"missing_{a}") for a in AXES],
        sum(F.count(F.when(_infinite(a), 1)) for a in AXES).alias("infinite_values"),
        F.min("Time").alias("first_time"), F.max("Time").alias("last_time"),
    )
    known = recordings.select("recording_id", F.lit(True).alias("_known"))
    return raw.join(dist, "recording_id").join(known, "recording_id", "left").select(
        "recording_id", "rows", "distinct_samples",
        (F.col("rows") - F.col("distinct_samples")).alias("repeated_rows"),
        (F.col("_hi") - F.col("_lo") + 1 - F.col("distinct_samples")).alias("lost_samples"),
        "missing_time", "bad_time", "missing_ax", "missing_ay", "missing_az",
        F.col("infinite_values").cast("bigint").alias("infinite_values"),
        "first_time", "last_time", F.col("_known").isNotNull().alias("in_manifest"),
    )


def write_sample_quality(report: DataFrame, out: str) -> DataFrame:
    """Write the quality report as a table (overwritten by a rerun) and read it back."""
    report.write.mode("overwrite").parquet(out)
    return report.sparkSession.read.parquet(out)


def dropout_onset(samples: DataFrame, axes=AXES) -> DataFrame:
    """Per recording and axis with a null, NaN or infinite value: the first such
    ``sample_idx`` and how many distinct samples lie at or after it (the
    samples whose band-passed value is lost)."""
    onsets = samples.groupBy("recording_id").agg(
        *[F.min(F.when(~is_finite(a), F.col("sample_idx"))).alias(f"_on_{a}") for a in axes])
    lost = onsets.where(F.coalesce(*[f"_on_{a}" for a in axes]).isNotNull())
    counted = join_by_block(distinct_samples(samples, ["sample_idx"]), lost, ["recording_id"]).groupBy("recording_id").agg(
        *[F.first(f"_on_{a}").alias(f"_on_{a}") for a in axes],
        *[F.count(F.when(F.col("sample_idx") >= F.col(f"_on_{a}"), 1)).alias(f"_lost_{a}") for a in axes],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("axis"), F.col(f"_on_{a}").alias("first_sample_idx"),
                 F.col(f"_lost_{a}").alias("lost_samples")) for a in axes]))
    return counted.select("recording_id", stacked.alias("s")).select(
        "recording_id", "s.axis", "s.first_sample_idx", "s.lost_samples"
    ).where(F.col("first_sample_idx").isNotNull())


def epoch_gaps(rows: DataFrame, binsize: str = "3T", *, keys=("recording_id",), time_us: str = "t_us") -> DataFrame:
    """Maximal runs of empty bins between each recording's first and last
    occupied bin: ``gap_start``, ``gap_end`` (labels of the first and last
    empty bin) and ``empty_bins``.  A bin is occupied by any timed row, even
    one whose values are all missing.

    Only occupied bins (one row each) reach the window that finds the next
    occupied bin, so its input is a small fraction of the samples.
    """
    keys = list(keys)
    occ, rule = occupied_bins(rows, binsize, keys=keys, time_us=time_us)
    w = Window.partitionBy(*keys).orderBy("_k")
    gaps = occ.select(*keys, "_k", "_origin", *(["_rule"] if "_rule" in occ.columns else []),
                      F.lead("_k").over(w).alias("_next"))
    gaps = gaps.where(F.col("_next") - F.col("_k") > 1).select(
        *keys, "_origin", *(["_rule"] if "_rule" in occ.columns else []),
        (F.col("_k") + 1).alias("_gs"), (F.col("_next") - 1).alias("_ge"),
        (F.col("_next") - F.col("_k") - 1).alias("empty_bins"))
    gaps = with_label(gaps, "_gs", "_origin", rule, out="gap_start")
    gaps = with_label(gaps, "_ge", "_origin", rule, out="gap_end")
    return gaps.select(*keys, "gap_start", "gap_end", "empty_bins")


def device_rate(rows: DataFrame, *, keys=("recording_id",), position: str = "sample_idx", time_us: str = "t_us") -> DataFrame:
    """The rate at which each recording's device really sampled: the keys,
    ``steps`` and ``device_rate`` in Hz.

    A step leads from one sample to the next position and takes up to a second;
    pauses, lost samples and clock jumps are no steps.  Steps are counted per
    block of positions.  A block's first sample is also given to the block
    before, which ends with the step to it.  Copies of a sample do no harm.
    """
    keys = list(keys)
    block, at = order_block(position), F.col(position)
    rows = rows.where(F.col(time_us).isNotNull()).select(*keys, at, time_us, F.explode(
        F.when(at == block * BLOCK, F.array(block - 1, block)).otherwise(F.array(block))).alias("_block"))
    order = Window.partitionBy(*keys, "_block").orderBy(position)
    rise = F.lead(time_us).over(order) - F.col(time_us)
    rises = rows.select(*keys, F.when(F.lead(position).over(order) == at + 1, rise).alias("_rise"))
    return rises.where(F.col("_rise").between(1, MICROS_PER_SECOND)).groupBy(*keys).agg(
        F.count("_rise").alias("steps"), (F.count("_rise") * MICROS_PER_SECOND / F.sum("_rise")).alias("device_rate"))


def band_check(status: DataFrame, rates: DataFrame) -> DataFrame:
    """The frequency band that the filter really passes for each recording that can
    run with the filter on.

    ``status`` is the checked manifest, ``rates`` the :func:`device_rate` per
    ``recording_id`` and ``source_kind``.  The filter knows its cutoffs only
    relative to the rate it assumes, so they move with the device's real rate.
    """
    runs = status.where((F.col("status") == "ok") & F.col("apply_filter"))
    off = F.col("device_rate") / F.col("sample_rate")
    return runs.join(rates, ["recording_id", "source_kind"], "left").select(
        "recording_id", F.col("sample_rate").alias("assumed_rate"), F.coalesce("steps", F.lit(0)).alias("steps"), "device_rate",
        (F.col("low_cutoff") * off).alias("real_low"), (F.col("high_cutoff") * off).alias("real_high"))
