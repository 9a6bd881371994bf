"""Hashed character n-grams and their document counts, for text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIX = np.uint32(2654435761)


def hashed_ngrams(text: str, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """The bucket (below 2**bits) of every n-gram of the lower-cased text with a
    space on either side, line breaks counting as spaces."""
    plain = f" {text.lower()} ".replace("\n", " ")
    codes = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), "<u4") + np.uint32(1)
    parts, rolling = [], codes
    for n in range(1, max(orders) + 1):
        if n > 1:
            rolling = rolling[:-1] * _MIX + codes[n - 1 :]
        if n in orders:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(2246822519 + 2 * n)
            parts.append(mixed >> np.uint32(32 - bits))
        if len(rolling) < 2:
            break
    return np.concatenate(parts) if parts else np.empty(0, "u4")


def document_counts(rows: DataFrame, group: Column, orders: tuple[int, ...], bits: int) -> DataFrame:
    """In how many texts of each group (0 or 1) a bucket occurs: bucket, none,
    some.  Every partition adds up its own texts before the exchange."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << bits), "i8")
        for batch in batches:
            for g, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[g, np.unique(hashed_ngrams(text.as_py() or "", orders, bits))] += 1
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype("i4")), pa.array(total[0, seen]), pa.array(total[1, seen])], ["bucket", "none", "some"]
        )

    parts = rows.select(group.cast("int"), "text").mapInArrow(count, "bucket int, none long, some long")
    return parts.groupBy("bucket").agg(F.sum("none").alias("none"), F.sum("some").alias("some"))
