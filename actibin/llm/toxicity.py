"""Score texts for toxicity with a naive Bayes weighted linear classifier.

A text is the set of its hashed character n-grams.  Each n-gram counts by its
naive Bayes log-count ratio, how much more often toxic than other labelled
texts hold it, and a logistic regression learns how far to trust the ratios.
A few toxic words can stand in a long text, so n-grams that toxic texts may hold
more or less often by mere chance do not count at all.
The ratios come from all labelled texts that may be learnt from; the regression is
fitted on at most about ``SAMPLE_PER_LABEL`` texts of either label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..shipping import ship_package
from .char_ngrams import document_counts, hashed_ngrams
from .common import held_out, in_one_task, labelled, read_table, row_mark, share_below

ORDERS = (4, 5)
BITS = 20
SMOOTHING = 1.0
LEAST_DEVIATION = 5.0  # standard deviations; chance takes hardly one of a million n-grams there
SAMPLE_PER_LABEL = 4000
TOXIC_FROM = 0.7


def log_count_ratios(counts: pd.DataFrame, none: int, some: int) -> np.ndarray:
    """Per bucket, log of its share among positive texts over that among others.
    Buckets seen rarely are drawn to 0, and ratios that chance could explain are set to 0."""
    ratio = np.zeros(1 << BITS, "f4")
    prior = some / (none + some)
    p = (counts["some"] + SMOOTHING * prior) / some
    q = (counts["none"] + SMOOTHING * (1 - prior)) / none
    expected = (counts["some"] + counts["none"]) * prior
    telling = np.abs(counts["some"] - expected) >= LEAST_DEVIATION * np.sqrt(expected * (1 - prior))
    ratio[counts["bucket"]] = np.where(telling, np.log(p / q), 0)
    return ratio


def known_buckets(text: str | None, ratio: np.ndarray) -> np.ndarray:
    """The distinct buckets of a text that have a ratio."""
    buckets = hashed_ngrams(text or "", ORDERS, BITS)
    return np.unique(buckets[ratio[buckets] != 0])


def fit_weights(sets: list[np.ndarray], label: np.ndarray, ratio: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on the ratios, with an L2 penalty that draws every
    n-gram's trust to a common small one: weight per bucket and intercept."""
    used, where = np.unique(np.concatenate([*sets, np.empty(0, "u4")]), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    value = ratio[used][where].astype("f8")
    trust, intercept = np.full(len(used), 0.1), 0.0
    square, square0 = np.full(len(used), 1e-6), 1e-6
    for _ in range(rounds):
        z = np.bincount(row, trust[where] * value, len(sets)) + intercept
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / len(label)
        slope = np.bincount(where, error[row] * value, len(used)) + 1e-5 * (trust - 0.1)
        square += slope**2
        square0 += error.sum() ** 2
        trust -= 0.05 * slope / np.sqrt(square)
        intercept -= 0.1 * error.sum() / np.sqrt(square0)
    weight = np.zeros(1 << BITS, "f4")
    weight[used] = trust * ratio[used]
    return weight, intercept


def train(rows: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept from labelled rows (doc_id, text, label 0 or 1).

    Without rows of both labels nothing can be told apart: the weights are 0 and
    the intercept gives the share of the label that is there, or a half.
    """
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    none, some = size.get(0, 0), size.get(1, 0)
    if not none or not some:
        return np.zeros(1 << BITS, "f4"), float(np.log((some + 1) / (none + 1)))
    ratio = log_count_ratios(document_counts(rows, F.col("label"), ORDERS, BITS).toArrow().to_pandas(), none, some)
    share = F.when(F.col("label") == 1, SAMPLE_PER_LABEL / some).otherwise(SAMPLE_PER_LABEL / none)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known_buckets(t.as_py(), ratio).astype("<u4").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "buckets"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            found = [np.frombuffer(b, "<u4") for b in table["buckets"].to_pylist()]
            weight, intercept = fit_weights(found, table["label"].to_numpy(), ratio)
            yield pa.RecordBatch.from_arrays([pa.array([weight.tobytes()]), pa.array([intercept])], ["weight", "intercept"])

    sample = rows.where(share_below(F.col("doc_id"), share)).select(F.col("label").cast("int"), "text")
    fitted = in_one_task(sample.mapInArrow(sets, "label int, buckets binary")).mapInArrow(fit, "weight binary, intercept double")
    weight, intercept = fitted.first() or (bytes(4 << BITS), 0.0)
    # The sample has more of the rarer label than the whole.
    taken = np.log(min(1, SAMPLE_PER_LABEL / some) / min(1, SAMPLE_PER_LABEL / none))
    return np.frombuffer(weight, "f4"), intercept - taken


def score(docs: DataFrame, weight: np.ndarray, intercept: float) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for every row.  Null and
    empty texts get the score of a text without known n-grams."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = np.array([weight[known_buckets(t.as_py(), weight)].sum(dtype="f8") for t in batch.column(2)])
            p = 1 / (1 + np.exp(-np.clip(z + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(p), pa.array((p >= TOXIC_FROM).astype("i4"))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, score double, predicted int")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` (doc_id, toxic) and score every document."""
    ship_package(docs.sparkSession)
    return score(docs, *train(labelled(docs, labels, "toxic")))


def drop_toxic(docs: DataFrame, known_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier, trained on ``known_docs``, does not
    call toxic; all columns unchanged.  Rows that share an id, or have none, are
    judged each by its own text."""
    ship_package(docs.sparkSession)
    rows = docs.select(row_mark(docs).alias("doc_id"), "text")
    toxic = score(rows, *train(labelled(known_docs, labels, "toxic"))).where("predicted = 1")
    toxic = toxic.select(F.col("doc_id").alias("toxic_mark")).distinct()
    return docs.join(toxic, row_mark(docs) == toxic["toxic_mark"], "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every row of ``documents``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
