"""Tell the language of a text from its character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial logistic
regression is trained on them one text at a time, following the regularised
leader: per-coordinate steps with an L1 penalty, which keeps the weights sparse,
and an L2 penalty.  A temperature, fitted on a fifth of the sample that the
weights have not seen, then makes the scores match how often they are right.

Document frequencies come from all texts that may be learnt from; the weights
from at most about ``SAMPLE_PER_LANGUAGE`` texts of each language.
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
from .common import held_out, in_one_task, read_table, share_below

ORDERS = (1, 2, 3)
BITS = 15
SAMPLE_PER_LANGUAGE = 1000
PASSES = 3
STEP, STEP_OFFSET, L1, L2 = 0.5, 1.0, 0.02, 0.1
UNKNOWN = "und"


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their values, a vector of length 1."""
    count = np.bincount(hashed_ngrams(text, ORDERS, BITS), minlength=1 << BITS)
    at = np.flatnonzero(count)
    value = (1 + np.log(count[at])) * idf[at]
    return at, value / max(np.sqrt(value @ value), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class Leader:
    """Weights (bucket by language) that follow the regularised leader."""

    def __init__(self, languages: int):
        self.pull = np.zeros(((1 << BITS) + 1, languages))
        self.square = np.zeros_like(self.pull)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        rate = (STEP_OFFSET + np.sqrt(self.square[at])) / STEP + L2
        return np.where(np.abs(pull) > L1, (np.sign(pull) * L1 - pull) / rate, 0.0)

    def learn(self, at: np.ndarray, value: np.ndarray, language: int) -> None:
        at, value = np.append(at, 1 << BITS), np.append(value, 1.0)  # the last is the intercept
        now = self.weights(at)
        error = _softmax(value @ now)
        error[language] -= 1
        slope = value[:, None] * error
        square = self.square[at]
        self.pull[at] += slope - (np.sqrt(square + slope**2) - np.sqrt(square)) / STEP * now
        self.square[at] = square + slope**2


def fit_temperature(z: np.ndarray, language: np.ndarray) -> float:
    """The temperature under which the right languages are likeliest."""
    rows = np.arange(len(z))
    loss = lambda t: -np.log(_softmax(z / t)[rows, language] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 5, 60), key=loss)) if len(z) else 1.0


def fit(texts: list[str], language: np.ndarray, languages: int, idf: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights (the last row is the intercept) and temperature."""
    vectors = [tf_idf(t, idf) for t in texts]
    order = np.random.default_rng(7).permutation(len(texts))
    kept, unseen = order[len(order) // 5 :], order[: len(order) // 5]
    leader = Leader(languages)
    for _ in range(PASSES):
        for k in kept:
            leader.learn(*vectors[k], language[k])
    weight = leader.weights(slice(None))
    z = np.array([vectors[k][1] @ weight[vectors[k][0]] + weight[-1] for k in unseen]).reshape(-1, languages)
    return weight, fit_temperature(z, language[unseen])


def train(rows: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, float]:
    """Languages, weights, inverse document frequencies and temperature from rows
    (doc_id, text, lang).  Without rows there are no languages."""
    size = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(size)
    idf = np.ones(1 << BITS)
    if len(languages) < 2:
        return languages, np.zeros(((1 << BITS) + 1, len(languages))), idf, 1.0
    counts = document_counts(rows, F.lit(0), ORDERS, BITS).toArrow().to_pandas()
    idf[counts["bucket"]] = np.log((1 + sum(size.values())) / (1 + counts["none"])) + 1

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            codes = np.array([languages.index(x) for x in table["lang"].to_pylist()])
            weight, temperature = fit(table["text"].to_pylist(), codes, len(languages), idf)
            yield pa.RecordBatch.from_arrays(
                [pa.array([weight.tobytes()]), pa.array([temperature])], ["weight", "temperature"]
            )

    share = F.create_map(*[F.lit(x) for k, n in size.items() for x in (k, SAMPLE_PER_LANGUAGE / n)])[F.col("lang")]
    sample = rows.where(share_below(F.col("doc_id"), share)).select("lang", "text")
    weight, temperature = in_one_task(sample).mapInArrow(fit_all, "weight binary, temperature double").first() or (b"", 1.0)
    weight = np.frombuffer(weight) if weight else np.zeros(((1 << BITS) + 1) * len(languages))
    return languages, weight.reshape(-1, len(languages)), idf, temperature


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the rows with a language that are not held out, and predict all.

    Returns doc_id, held_out, lang_pred (``und`` for a text that is null or has no
    letter, and where no language could be learnt) and score (how likely the
    prediction is right; 0 for ``und``).
    """
    ship_package(docs.sparkSession)
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages, weight, idf, temperature = train(known.select("doc_id", "text", "lang"))

    def one(text: str | None) -> tuple[str, float]:
        if not languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, value = tf_idf(text, idf)
        chance = _softmax((value @ weight[at] + weight[-1]) / temperature)
        best = int(chance.argmax())
        return languages[best], float(chance[best])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [one(t) for t in batch.pop("text")]
            yield batch.assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents``."""
    return identify_languages(read_table(spark, folder, "documents"))
