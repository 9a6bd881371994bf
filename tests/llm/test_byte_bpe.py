"""Byte-level BPE against the tiktoken library, and as an exact round trip."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from actibin.llm import byte_bpe

# Made-up pieces: contractions, runs of blanks, letters of several bytes, special tokens' names.
PIECES = ["the", " unbelievably", "n't", "'ll", "'LL", " ", "  ", "\n", "\t\n", "\xa0", "\x1c", "\x85", "　", "é", "éonçé", "日本語", "ก็", "🙂", "½",
          "2024", "...", "<|endoftext|>", "aaaaaaa", "\x00", "̇", "ß", "xq", "İ"]


@pytest.fixture(scope="module")
def tokenizer():
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize(("most_words", "most_learnt"), [(200_000, 300_000), (5, 20)])
def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark, tokenizer, monkeypatch, most_words, most_learnt):
    monkeypatch.setattr(byte_bpe, "MOST_WORDS", most_words)
    monkeypatch.setattr(byte_bpe, "MOST_LEARNT", most_learnt)
    pick = random.Random(3)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(1, 12))) for _ in range(400)]
    letters = np.random.default_rng(1).integers(97, 123, 6000, "u1").tobytes().decode()  # one very long word
    texts += [None, "", " ", letters, "na" * 3000, texts[0], "word " * 5000]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, bytes int").repartition(3)
    got = byte_bpe.decode(byte_bpe.encode(docs, byte_bpe.default_ranks()), byte_bpe.default_ranks()).collect()
    assert len(got) == len(rows)
    wanted = {r[0]: r[1] or "" for r in rows}
    for row in got:
        text = wanted[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode_ordinary(text), text
        assert row.bytes == text.encode()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(docs, byte_bpe.default_ranks()).count() == 0


def test_words_are_not_counted_before_texts_are_encoded(spark):
    spark.sparkContext.setJobGroup("encoding", "")
    byte_bpe.encode(spark.createDataFrame([(1, "one two")], "doc_id long, text string"), byte_bpe.default_ranks())
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("encoding")
