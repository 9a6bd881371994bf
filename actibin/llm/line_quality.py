"""Score documents for quality from the quality of their lines.

A linear-chain conditional random field labels every line good or bad.  It sees
how the line and its two neighbours are written (capitals, symbols, table bars,
repeated words, length) and how labels follow each other.  The chance that each
line is good, from a forward and a backward pass, weighted by the line's length,
gives the document's score.

Lines have no labels of their own, so in training they take their document's.
At most about ``SAMPLE_PER_LABEL`` documents of either label are learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..shipping import ship_package
from .common import held_out, in_one_task, labelled, read_table, share_below

SAMPLE_PER_LABEL = 2000
GOOD_FROM = 0.5
ROUNDS = 150
_SYMBOLS = "#$%&*=<>{}~^_\\@"
_OWN = 11


def line_features(line: str, seen: bool) -> tuple[float, ...]:
    """How a line is written.  ``seen``: the document has had the same line."""
    words = line.split()
    n = len(words) or 1
    return (
        sum(map(str.isupper, words)) / n,
        line.count("!") / n,
        line.count("|") / n,
        min(sum(map(line.count, _SYMBOLS)) / n, 5.0),
        sum(map(str.__eq__, words, words[1:])) / n,
        min(sum(map(line.count, "0123456789")) / n, 5.0),
        min(len(line) / n, 30.0) / 10,
        np.log1p(len(line)) / 5,
        float(line.rstrip().endswith((".", "!", "?", ":", '"'))),
        float(not words),
        float(seen),
    )


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with those of its neighbours, and line lengths.
    A document without text has one empty line."""
    lines = (text or "").split("\n")
    seen: set[int] = set()
    own = np.empty((len(lines), _OWN), "f4")
    for k, line in enumerate(lines):
        mark = hash(line)
        own[k] = line_features(line, mark in seen)
        seen.add(mark)
    around = np.zeros((len(lines), 3 * _OWN + 1), "f4")
    around[:, :_OWN] = own
    around[1:, _OWN : 2 * _OWN] = own[:-1]
    around[:-1, 2 * _OWN : 3 * _OWN] = own[1:]
    around[:, -1] = 1
    return around, np.array([len(x) + 1.0 for x in lines])


def marginals(unary: np.ndarray, size: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a batch of chains, the chance that each line is good, and per chain how
    many neighbours are expected to be both bad and both good.

    ``unary`` (line, chain) is a line's score for good over bad, ``size`` the lines
    per chain and ``stay`` the scores for two bad and two good neighbours.
    """
    lines, chains = unary.shape
    score = np.stack([np.zeros_like(unary), unary], axis=2)
    pair = np.diag(stay)
    ahead, behind = np.zeros((lines, chains, 2)), np.zeros((lines, chains, 2))
    ahead[0] = score[0]
    for t in range(1, lines):
        come = ahead[t - 1][:, :, None] + pair
        ahead[t] = np.logaddexp(come[:, 0], come[:, 1]) + score[t]
    for t in range(lines - 2, -1, -1):
        go = (behind[t + 1] + score[t + 1])[:, None, :] + pair
        inside = (t + 1 < size)[:, None]
        behind[t] = np.where(inside, np.logaddexp(go[:, :, 0], go[:, :, 1]), 0)
    both = ahead + behind
    total = np.logaddexp(both[..., 0], both[..., 1])
    good = np.exp(both[..., 1] - total)
    same = np.exp(ahead[:-1] + stay + score[1:] + behind[1:] - total[:-1, :, None])
    same *= (np.arange(1, lines)[:, None] < size)[:, :, None]
    return good, same.sum(axis=0)


def _batches(sizes: np.ndarray, cells: int = 200_000) -> Iterator[np.ndarray]:
    """Chains of similar size together, so that little is padded."""
    order, start = np.argsort(sizes, kind="stable"), 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end + 1 - start) * sizes[order[end]] <= cells and sizes[order[end]] <= 2 * sizes[order[start]]:
            end += 1
        yield order[start:end]
        start = end


def _padded(parts: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((max(map(len, parts)), len(parts)))
    for k, part in enumerate(parts):
        out[: len(part), k] = part
    return out


def fit(features: list[np.ndarray], label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and neighbour scores of highest likelihood, each document
    counting the same."""
    sizes = np.array([len(f) for f in features])
    weight, stay = np.zeros(3 * _OWN + 1), np.zeros(2)
    square = np.full(len(weight) + 2, 1e-8)
    groups = [(g, np.concatenate([features[k] for k in g])) for g in _batches(sizes)]
    for _ in range(ROUNDS):
        slope = 1e-4 * np.concatenate([weight, stay])
        for g, stacked in groups:
            ends = np.cumsum(sizes[g])
            good, same = marginals(_padded(np.split(stacked @ weight, ends[:-1])), sizes[g], stay)
            chance = np.concatenate([good[: sizes[k], i] for i, k in enumerate(g)])
            error = (chance - np.repeat(label[g], sizes[g])) / np.repeat(sizes[g], sizes[g])
            pairs = np.maximum(sizes[g] - 1, 1)[:, None]
            truth = np.stack([1 - label[g], label[g]], axis=1) * (sizes[g] - 1)[:, None]
            slope += np.concatenate([error @ stacked, ((same - truth) / pairs).sum(axis=0)]) / len(features)
        square += slope**2
        step = 0.2 * slope / np.sqrt(square)
        weight, stay = weight - step[:-2], stay - step[-2:]
    return weight, stay


def quality_scores(texts: list[str | None], weight: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """The share of each text, by length, that stands in good lines."""
    found = [document_features(t) for t in texts]
    sizes = np.array([len(f) for f, _ in found], "i8")
    out = np.zeros(len(texts))
    for g in _batches(sizes):
        good, _ = marginals(_padded([found[k][0] @ weight for k in g]), sizes[g], stay)
        for i, k in enumerate(g):
            out[k] = np.average(good[: sizes[k], i], weights=found[k][1])
    return np.clip(out, 0, 1)


def train(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit on rows (doc_id, text, label 0 or 1).  Without rows all scores are a half."""
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, SAMPLE_PER_LABEL / size.get(1, 1)).otherwise(SAMPLE_PER_LABEL / size.get(0, 1))

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, label = [], []
        for batch in batches:
            features += [document_features(t.as_py())[0] for t in batch.column(1)]
            label += batch.column(0).to_pylist()
        if features:
            weight, stay = fit(features, np.array(label, "f8"))
            yield pa.RecordBatch.from_arrays([pa.array([weight.tolist()]), pa.array([stay.tolist()])], ["weight", "stay"])

    sample = rows.where(share_below(F.col("doc_id"), share)).select(F.col("label").cast("int"), "text")
    fitted = in_one_task(sample).mapInArrow(fit_all, "weight array<double>, stay array<double>").first()
    return (np.array(fitted[0]), np.array(fitted[1])) if fitted else (np.zeros(3 * _OWN + 1), np.zeros(2))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` (doc_id, quality) and score every document.

    Returns doc_id, held_out, score (0 to 1) and predicted.  Null and empty texts
    are scored as one empty line.
    """
    ship_package(docs.sparkSession)
    weight, stay = train(labelled(docs, labels, "quality"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = quality_scores(batch.column(2).to_pylist(), weight, stay)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(p), pa.array((p >= GOOD_FROM).astype("i4"))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every row of ``documents``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
