"""Shuffle a whole corpus into shards in two passes.

Pass one scatters the documents by seeded hashes: first to a shard, then to one
of the shard's buckets, of which there are enough that each fits in memory.
Pass two shuffles each bucket with Fisher-Yates and writes it.  Read one after
the other, the buckets of a shard are the shard's rows in random order.

The shard follows from the document id and the number of shards alone: every
shard draws a hash for the id and the highest draw wins.  One more shard
therefore takes documents from the others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .common import read_table

SHARDS = 24
SEED = 20240229
BUCKET_BYTES = 16 << 20


def shard_of(doc_id: Column, shards: int, seed: int = SEED) -> Column:
    """The shard, from 0, whose seeded hash of the id is highest."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(doc_id, s, F.lit(seed)).alias("draw"), s.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def text_bytes(text: Column) -> Column:
    """Bytes of the text in UTF-8 (null: none) plus 8 for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shuffle_to_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All documents in random order within shards.

    Returns shard, slot (place in the shard, gapless from 0) and doc (a struct
    of all input columns).  Documents without an id go to shards together and
    to buckets by their text.  Shards and buckets hold the same rows on every run.
    Buckets and their rows are put in order before they are shuffled, so a task
    that runs again after a lost executor draws the same order; another number
    of partitions may draw another.  An empty table gives no rows.
    """
    total = docs.agg(F.sum(text_bytes(F.col("text")))).first()[0] or 0
    buckets = 1 + total // (shards * bucket_bytes)
    shard = shard_of(F.col("doc_id"), shards, seed)
    within = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    bucket = F.pmod(F.xxhash64(within, F.lit(seed + 1)), F.lit(buckets))
    scattered = docs.select(
        shard.alias("shard"),
        bucket.alias("bucket"),
        F.struct("doc_id", F.xxhash64("text").alias("tie"), F.struct(*docs.columns).alias("doc")).alias("row"),
    )
    before = "over (partition by shard order by bucket rows between unbounded preceding and 1 preceding)"
    starts = (
        scattered.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "bucket", F.expr(f"coalesce(sum(rows) {before}, 0)").alias("start"))
    )
    shuffled = (
        scattered.groupBy("shard", "bucket")
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "bucket", F.shuffle("rows", seed).alias("rows"))
    )
    return (
        shuffled.join(starts, ["shard", "bucket"])
        .select("shard", "start", F.posexplode("rows").alias("place", "row"))
        .select("shard", (F.col("start") + F.col("place")).alias("slot"), F.col("row.doc").alias("doc"))
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows in slot order."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard all ``documents``, write the shards and list what they hold."""
    out = run_folder(spark, "shards")
    write_shards(shuffle_to_shards(read_table(spark, folder, "documents")), out)
    stored = spark.read.schema(
        "slot long, doc struct<doc_id: long, text: string>, shard int"
    ).parquet(out)
    doc_id, text = F.col("doc.doc_id"), F.col("doc.text")
    return stored.select(
        doc_id.alias("doc_id"),
        text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(doc_id, SHARDS + 1).alias("grown_shard"),
    )
