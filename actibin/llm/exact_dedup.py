"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Each scan partition reduces its documents to a run of digests, each with the
smallest document id seen for it.  Runs are then merged ``FAN_IN`` at a time,
round after round, until one run is left.  Every merge keeps the smallest id
per digest and adds up the copies, so a text that fills a third of the table is
down to one row per run before the first exchange.  A run is spread over
many tasks by digest; no task holds a whole run.

Texts are equal when they are identical after each stretch of blanks (space and
the characters 9 to 13) became one space.  Null text counts as empty.  Two
digests only merge when the texts' byte length and a second, independent hash
agree as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, free_name, read_table

FAN_IN = 16
MERGE_ROUNDS = 3
FIRST_RUNS = FAN_IN**MERGE_ROUNDS

# Stretches of blanks that are not already a single space.
_UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def even_blanks(text: Column) -> Column:
    """The text with each stretch of blanks as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_BLANKS, " ")


def _identity(text: Column) -> Column:
    even = even_blanks(text)
    return F.struct(
        F.unhex(F.sha2(even, 256)).alias("digest"),
        F.octet_length(even).alias("bytes"),
        F.xxhash64(even).alias("second"),
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text from rows (identity, doc_id, place, run):
    identity, keep (the smallest doc_id and its place) and group_size.

    Rows without an id come after all others; among rows with the same id the
    first place wins.
    """
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    runs = digests.groupBy("identity", "run").agg(
        F.min(first).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    for _ in range(MERGE_ROUNDS):
        runs = runs.groupBy("identity", F.expr(f"run div {FAN_IN}").alias("run")).agg(
            F.min("keep").alias("keep"), F.sum("group_size").alias("group_size")
        )
    return runs.drop("run")


def label_copies(docs: DataFrame) -> DataFrame:
    """Say for every document whether it stays and which row stands for it.

    Returns one row per input row: doc_id, keep_id (id of the row that stays),
    group_size, kept, text_sha256 (of the text with even blanks).  Exactly one
    row of each group of equal texts is kept, also when a row is repeated
    with the same id.  An empty table gives no rows.
    """
    digests = cut(
        docs.select(
            "doc_id",
            _identity(F.col("text")).alias("identity"),
            F.monotonically_increasing_id().alias("place"),
            (F.spark_partition_id() % FIRST_RUNS).cast("long").alias("run"),
        )
    )
    groups = merge_runs(digests)
    return digests.drop("run").join(groups, "identity").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"),
        F.lower(F.hex("identity.digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns unchanged."""
    key, turn = free_name(docs, "row_key"), free_name(docs, "row_turn")
    named = lambda doc_id, digest: F.concat_ws(":", digest, doc_id.cast("string"))
    kept = label_copies(docs).where("kept").select(named(F.col("doc_id"), F.col("text_sha256")).alias(key))
    keyed = docs.withColumn(key, named(F.col("doc_id"), F.sha2(even_blanks(F.col("text")), 256)))
    # A repeated row has the key of the one that stays; the first of them is taken.
    return (
        keyed.join(kept, key, "left_semi")
        .withColumn(turn, F.expr(f"row_number() over (partition by `{key}` order by `{key}`)"))
        .where(F.col(turn) == 1)
        .drop(key, turn)
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with the row that stands for its text."""
    return label_copies(read_table(spark, folder, "documents"))
