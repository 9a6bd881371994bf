"""What a choice of profile does to the measured activity: every recording under every profile.

The profiles that come to the same settings for a recording share one run, and the runs that
differ only in bin size share one pass of the filter: its output is added up in cells of time that no
bin cuts, and each run folds these few cells into its own bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.binsize import cell_width
from ..operators.epochs import VALUE_COLUMNS, epochs_of_sums, floor_div, value_sums
from ..operators.ordering import join_by_block
from .by_profile import binsize_rule, signals_with_settings
from .manifest import check_manifest

BAND = ["apply_filter", "sample_rate", "low_cutoff", "high_cutoff"]
RUN = ["binsize", *BAND]


def compare_profiles(rows: DataFrame, recordings: DataFrame, settings: DataFrame, out: str) -> DataFrame:
    """Run every table recording under every profile that suits it.

    ``rows`` holds ``recording_id, sample_idx, t_us`` and raw ``Ax, Ay, Az``.
    Writes the epochs of all runs under ``out/epochs``, keyed by ``profile_id``,
    ``recording_id`` and ``Time``.  Returns per run the number of epochs, of
    those without activity, and the mean and greatest activity.
    """
    # Every recording with every profile is what is asked for: two small tables.
    pairs = recordings.drop("profile_id").crossJoin(settings.select("profile_id"))
    status = check_manifest(pairs, settings, rows, None).where(F.col("status") == "ok")
    # A run is named by the first of its profiles; without the filter no band matters.
    band = [F.when(F.col("apply_filter"), F.col(c)).otherwise(0.0).alias(c) for c in RUN[2:]]
    runs = status.select("recording_id", "profile_id", *RUN[:2], *band).groupBy("recording_id", *RUN).agg(
        F.min("profile_id").alias("run"), F.collect_list("profile_id").alias("profiles")).checkpoint()
    bands = runs.groupBy("recording_id", *BAND).agg(F.min("run").alias("band")).checkpoint()
    one = bands.groupBy("recording_id").agg(F.collect_list("band").alias("band"))
    copies = join_by_block(rows, one, ["recording_id"]).withColumn("band", F.explode("band"))
    signals, _ = signals_with_settings(copies, bands, keys=["recording_id", "band"])
    width = cell_width(r.binsize for r in runs.select("binsize").distinct().collect())  # at most one per profile
    cells = signals.where(F.col("t_us").isNotNull()).groupBy("recording_id", "band", (floor_div(F.col("t_us"), width) * width).alias("t_us")).agg(
        *value_sums(VALUE_COLUMNS))
    rules = runs.join(bands, ["recording_id", *BAND]).select("recording_id", "band", "run", binsize_rule("binsize").alias("rule"))
    sums = cells.checkpoint().join(rules, ["recording_id", "band"])
    epochs = epochs_of_sums(sums, F.col("rule"), keys=["recording_id", "run"])
    members = runs.select("recording_id", "run", F.explode("profiles").alias("profile_id"))
    epochs.join(members, ["recording_id", "run"]).select(
        "profile_id", "recording_id", "Time", "Ax", "Ay", "Az", "SVM").write.mode("overwrite").parquet(f"{out}/epochs")
    found = rows.sparkSession.read.parquet(f"{out}/epochs").groupBy("profile_id", "recording_id").agg(
        F.count(F.lit(1)).alias("epochs"), F.count(F.when(F.col("SVM").isNull(), 1)).alias("empty_epochs"),
        F.avg("SVM").alias("mean_svm"), F.max("SVM").alias("max_svm"))
    return members.select("profile_id", "recording_id").join(found, ["profile_id", "recording_id"], "left").fillna(
        0, ["epochs", "empty_epochs"])
