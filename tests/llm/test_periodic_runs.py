"""Periodic runs against a scan of every lag of every text."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from actibin.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by comparing the words with themselves at every lag, smallest first."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end - start >= max(lag, 12 - lag):
                found.setdefault((start, end + lag - start), lag)
            start = max(end, start + 1)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def made_up(pick: random.Random) -> list[int]:
    """Words from a small set, so that runs lie in, beside and across each other."""
    words, kinds = [], pick.choice([2, 2, 3, 4, 50])
    for _ in range(pick.randint(0, 6)):
        part = [pick.randrange(kinds) for _ in range(pick.choice([1, 3, 9, 17, 33, 40, 60]))]
        if pick.random() < 0.5:
            part = (part[:2] * 40)[: pick.randint(5, 70)] + [pick.randrange(kinds)]
        words += (part * pick.choice([1, 1, 2, 2, 3]))[: -pick.randint(1, len(part))]
        words += [pick.randrange(kinds) for _ in range(pick.randint(0, 9))]
    return words


def test_runs_equal_those_of_all_lags():
    pick = random.Random(11)
    for _ in range(1500):
        words = made_up(pick)
        assert periodic_runs.find_runs(np.array(words, "i8")) == all_runs(words), words


def test_documents(spark):
    pick = random.Random(2)
    texts = [" ".join(f"w{k}" for k in made_up(pick)) for _ in range(150)]
    texts += [None, "", " \n ", "na " * 30000, "one\ttwo\x0bthree\x0c" * 6, "a\xa0b " * 12, "one two three", texts[0]]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(got) == len(rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words) if len(words) < 10000 else [(0, len(words), 1)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        expected = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        assert tuple(got[doc_id]) == (
            doc_id, len(runs), *expected, digest("".join(f"{a},{n},{p}\n" for a, n, p in runs)),
            digest(" ".join(w for at, w in enumerate(words) if at not in dropped)))
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(nothing).count() == 0
