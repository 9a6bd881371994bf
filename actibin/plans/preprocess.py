"""Preprocessing: raw tri-axial samples to epoch means of the signal vector magnitude.

    samples -> (optional) band-pass of each axis -> SVM per sample -> mean per bin, empty bins kept

All recordings of the input are processed in one Spark plan.  The settings
are checked on the driver before any work is planned.  With the filter on,
the axis means are of the filtered signal; the band-pass removes gravity and
the magnitude subtracts 1 g again, so filtered motion under 1 g scores 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.magnitude import svm
from ..functions.settings import settings_problem
from ..operators.bandpass import bandpass
from ..operators.epochs import VALUE_COLUMNS, epoch_means
from ..sources.samples import SAMPLE_KEY, with_time

AXES = ("Ax", "Ay", "Az")


def preprocess(
    samples: DataFrame,
    binsize: str = "3T",
    apply_filter: bool = True,
    sample_rate: float = 100.0,
    low_cutoff: float = 0.5,
    high_cutoff: float = 20.0,
    *,
    keys: Sequence[str] = ("recording_id",),
    position: str = "sample_idx",
    time_us: str = "t_us",
    axes: Sequence[str] = AXES,
    means_of: Sequence[str] = (),
    fill: bool = True,
) -> DataFrame:
    """Epoch means of (optionally band-passed) axes and their per-sample SVM.

    ``samples`` holds the recording keys, a ``position`` ordering each
    recording's samples (repeated positions are copies and count once), the
    time as wall micros in ``time_us`` and the three ``axes``.  Further numeric
    columns named in ``means_of`` are averaged as they come, never filtered.
    Returns the keys, ``Time`` and the means ``Ax, Ay, Az, SVM`` and ``means_of``.
    """
    problem = settings_problem(binsize, apply_filter, sample_rate, low_cutoff, high_cutoff)
    if problem:
        raise ValueError(f"settings cannot be used: {problem}")
    keys, means_of = list(keys), list(means_of)
    ax, ay, az = axes
    if apply_filter:
        rows = bandpass(
            samples, [ax, ay, az], low=low_cutoff, high=high_cutoff, sample_rate=sample_rate, order=4,
            keys=keys, position=position, carry=[time_us, *means_of], outputs=list(AXES),
        )
    else:
        # Copies of a sample are identical: merging them with max keeps the
        # aggregation hashed and stops later filters from being pushed into it.
        rows = samples.groupBy(*keys, position).agg(
            F.max(time_us).alias(time_us), F.max(ax).alias("Ax"), F.max(ay).alias("Ay"), F.max(az).alias("Az"),
            *[F.max(c).alias(c) for c in means_of])
    rows = rows.withColumn("SVM", svm("Ax", "Ay", "Az"))
    # Origins and bin ranges from the input times: the band-passed rows are
    # then computed once.
    return epoch_means(rows, binsize, keys=keys, time_us=time_us, fill=fill, value_cols=[*VALUE_COLUMNS, *means_of],
                       extent_source=samples.select(*keys, time_us))


def sample_rows(samples: DataFrame) -> DataFrame:
    """Uploaded samples as preprocessing input: ``recording_id, sample_idx, t_us, Ax, Ay, Az``.

    Rows are not de-duplicated here; the preprocessing steps drop copies
    where they shuffle anyway.
    """
    return with_time(samples.select(*SAMPLE_KEY, "time_text", "ax", "ay", "az")).select(
        *SAMPLE_KEY, "t_us", F.col("ax").alias("Ax"), F.col("ay").alias("Ay"), F.col("az").alias("Az")
    )


def preprocess_samples(samples: DataFrame, **settings) -> DataFrame:
    """:func:`preprocess` over the uploaded sample table."""
    return preprocess(sample_rows(samples), **settings)
