"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

A vocabulary is a file of ranks: a line per token, its bytes in base64 and its rank,
which is also its id.  Texts are cut into words by a split pattern, and each word's
bytes are merged in the order of the ranks.

A task merges a word when it first meets it and remembers its ids, and those of the
stretches between spaces, so that most of a text is looked up.  No text is shuffled,
and no task needs to know the words of another.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..shipping import ship_package
from .common import read_table

# How the vocabulary's makers cut texts into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS = 200_000  # words that a task remembers
MOST_LEARNT = 300_000  # parts of texts that a task remembers
LONGEST_LEARNT = 64
BATCH_TEXTS = 1000


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The rank of every token of a vocabulary file."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word: of all neighbouring parts that make a token, those of the
    lowest rank are joined first, from the left.  Long words take hardly more time a byte."""
    if word in ranks:
        return [ranks[word]]
    size, rank_of = len(word), ranks.get
    end, before = list(range(1, size + 1)), list(range(-1, size))  # by a part's start: its end (0: joined), the part before
    pairs = [(rank, at) for at in range(size - 1) if (rank := rank_of(word[at : at + 2])) is not None]
    heapify(pairs)
    while pairs:
        rank, at = heappop(pairs)
        middle = end[at]
        if middle in (0, size) or rank_of(word[at : end[middle]]) != rank:
            continue  # one of the two has been joined to another part since
        until = end[at] = end[middle]
        end[middle] = 0
        if until < size:
            before[until] = at
            if (rank := rank_of(word[at : end[until]])) is not None:
                heappush(pairs, (rank, at))
        if at and (rank := rank_of(word[before[at] : until])) is not None:
            heappush(pairs, (rank, before[at]))
    return [ranks[word[at:until]] for at, until in enumerate(end) if until]


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few enough at a time that their Python objects stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(at, BATCH_TEXTS)


def cut(text: str) -> tuple[str, list[str]]:
    """The start of a text, and the parts that follow, each without its leading space.

    A space between two other signs always begins a word, so texts can be cut there
    before the split pattern is applied.  A text with spaces side by side or with
    unusual signs is all start."""
    if "  " in text or " \n" in text or "\n " in text or not text.replace("\n", "").isprintable():
        return text, []
    start, *parts = text.split(" ")
    return start, parts


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ``ids``, the token ids of the whole text as little-endian 32-bit
    numbers, for every row.  Special tokens are ordinary text.  A null or empty text
    has no ids; repeated rows are encoded like others."""
    ship_package(docs.sparkSession)
    ranks = read_ranks(rank_file)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        words_of = regex.compile(pattern).findall
        words: dict[str, bytes] = {}
        parts: dict[str, bytes] = {}

        def ids_of(text: str) -> bytes:
            found = []
            for word in words_of(text):
                ids = words.get(word)
                if ids is None:
                    ids = array("I", merge(word.encode(), ranks)).tobytes()
                    if len(word) <= LONGEST_LEARNT:
                        words[word] = ids
                found.append(ids)
            return b"".join(found)

        for batch in small(batches):
            whole = []
            for text in batch.column(1):
                if len(words) > MOST_WORDS:
                    words.clear()
                if len(parts) > MOST_LEARNT:
                    parts.clear()
                start, others = cut(text.as_py() or "")
                ids = [ids_of(start), *map(parts.get, others)]
                if None in ids:
                    for at, part in enumerate(others, 1):
                        if ids[at] is None:
                            ids[at] = parts.get(part) or ids_of(" " + part)
                            if len(part) <= LONGEST_LEARNT:
                                parts[part] = ids[at]
                whole.append(b"".join(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, "doc_id long, ids binary")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``bytes``, the joined bytes of each row's tokens."""
    ranks = read_ranks(rank_file)
    token = dict(zip(ranks.values(), ranks, strict=True))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [b"".join(map(token.__getitem__, memoryview(ids).cast("I"))) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(join, "doc_id long, ids binary, bytes binary")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` encoded and decoded again: doc_id, n_tokens, and the
    SHA-256 of the ids (little-endian 32-bit numbers) and of the decoded bytes."""
    tokens = encode(read_table(spark, folder, "documents"), default_ranks())
    return decode(tokens, default_ranks()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
