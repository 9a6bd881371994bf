"""Pack tokenised documents into training sequences of fixed size.

Documents become token ids followed by an end id, and only those longer than a
sequence are cut.  The pieces are dealt at random into groups of bounded
size, and every group is packed by bin completion: the largest piece left
opens a sequence, and a branch-and-bound search looks for the pieces that
complete it.  The search starts from the best-fit filling, tries larger pieces
first, skips choices that cannot waste less than the best filling so far, and
ends when nothing is wasted.  Pieces of equal length are interchangeable, so a
filling found once is used as often as the supply allows.  Each group leaves
at most about one sequence part empty, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..shipping import ship_package
from .common import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_DOCUMENTS = 25_000
SEARCH_STEPS = 500
MOST_WORDS_KEPT = 1_000_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of blank-separated words, as bytes of native 32-bit ids.

    Only for tokenizers that ignore case and treat words apart, closing each
    with a token of its own (``</w>``).
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Words of the letters a to z come out of any clean-up as they are, so theirs is left out.
        plain = {**json.loads(tokenizer_json), "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        self.closes = bytearray(self.tokenizer.get_vocab_size())
        for token, number in self.tokenizer.get_vocab().items():
            self.closes[number] = token.endswith("</w>")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str], tokenizer) -> None:
        """Encode words made of letters in one call."""
        ids = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        ends = [at for at, number in enumerate(ids, 1) if self.closes[number]]
        if len(ends) == len(words):  # else a letter came apart, and words are encoded one by one
            for word, start, end in zip(words, [0, *ends], ends, strict=False):
                self[word] = array("I", ids[start:end]).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if stem != word and stem.lower().isalpha():  # signs after letters stand apart
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = array("I", self._ids(word)).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def document(self, text: str | None) -> bytes:
        """All ids of a text and the end id."""
        if len(self) > MOST_WORDS_KEPT:
            self.clear()
        text = text or ""
        if "Σ" not in text:  # its lower case depends on the place in the word
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self.get, words))
        unknown = [at for at, known in enumerate(ids) if known is None]
        if unknown:
            stems = {words[at].rstrip(string.punctuation) for at in unknown}
            stems = [w for w in stems if w not in self and w.isalpha()]
            plain = [w for w in stems if w.isascii() and w.islower()]
            self._learn(plain, self.plain)
            if len(plain) < len(stems):
                self._learn([w for w in stems if w not in self], self.tokenizer)
            for at in unknown:
                ids[at] = self[words[at]]
        return b"".join(ids) + array("I", [END_ID]).tobytes()


def _cut_documents(tokenizer_json: str, size: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.document(text.as_py())
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return pieces


def complete(room: int, lengths: list[int], supply: dict[int, int]) -> list[int]:
    """The lengths that fill ``room`` with least waste, larger ones first.

    ``lengths`` ascend and each has ``supply`` left.  After SEARCH_STEPS choices
    the best filling so far is taken.
    """
    best: list[int] = []
    waste, steps = room, 0
    taken: list[int] = []

    def search(left: int, upto: int) -> None:
        nonlocal best, waste, steps
        at = bisect_right(lengths, min(left, upto)) - 1
        while at >= 0 and waste and steps < SEARCH_STEPS:
            length = lengths[at]
            at -= 1
            if taken.count(length) == supply[length]:
                continue
            steps += 1
            rest = left - length
            taken.append(length)
            if rest < waste:
                best, waste = taken.copy(), rest
            if rest >= lengths[0]:
                search(rest, length)
            elif rest >= waste and rest:
                at = -1  # smaller pieces only waste more here, unless more of them fit
                if left - lengths[0] >= lengths[0]:
                    at = bisect_right(lengths, left - lengths[0]) - 1
                    at = at if lengths[at] < length else bisect_right(lengths, length - 1) - 1
            taken.pop()

    search(room, room)
    return best


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length (1 to ``size``)."""
    order = np.argsort(lengths, kind="stable")
    present, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
    upto = {int(n): int(f + c) for n, f, c in zip(present, first, count, strict=True)}
    supply = {int(n): int(c) for n, c in zip(present, count, strict=True)}
    left = [int(n) for n in present]
    sequence, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    made = 0
    while left:
        largest = left[-1]
        supply[largest] -= 1
        filling = [largest, *complete(size - largest, left, supply)] if size - largest >= left[0] else [largest]
        supply[largest] += 1
        uses = {n: filling.count(n) for n in set(filling)}
        times = min(supply[n] // k for n, k in uses.items())
        at = 0
        for n in filling:
            upto[n] -= times
            rows = order[upto[n] : upto[n] + times]
            sequence[rows] = np.arange(made, made + times)
            offset[rows] = at
            at += n
        made += times
        for n, k in uses.items():
            supply[n] -= k * times
            if not supply[n]:
                left.remove(n)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise all documents and place every piece in a sequence.

    Returns per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id and offset.  Null or empty text is the end id alone; repeated
    rows are packed like others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    groups = 1 + docs.count() // GROUP_DOCUMENTS
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut_documents(tokenizer_json, size), _PIECES)

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        sequence, offset = pack(rows["length"].to_numpy(), size)
        rows["sequence_id"] = (rows.pop("group").to_numpy().astype("i8") << 40) + sequence
        rows["offset"] = offset
        return rows

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack_group, _PIECES + ", sequence_id long, offset long")
    )


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
