"""Small helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


MOST_LABELS_BROADCAST = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, whatever its case."""
    used = {c.lower() for c in df.columns}
    while base.lower() in used:
        base += "_"
    return base


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later uses neither repeat the work nor depend on a single executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def in_one_task(sample: DataFrame) -> DataFrame:
    """A small sample in a single task, in an order that depends on its rows only.
    All tasks still take part in drawing it."""
    return sample.repartition(1).sortWithinPartitions(F.xxhash64(*sample.columns))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from.  A null
    id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def row_mark(docs: DataFrame) -> Column:
    """A number for each id and text, never null; rows that agree in both share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def share_below(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of all keys; the same keys in every run."""
    part = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return part < share


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The texts that may be learnt from, with their label: doc_id, text, label."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    if known.count() <= MOST_LABELS_BROADCAST:  # rows of an id and a number
        known = F.broadcast(known)
    return docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text").join(known, "doc_id").select("doc_id", "text", "label")
