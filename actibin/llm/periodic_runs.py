"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal, at
least ``2 * period`` and ``LEAST_WORDS`` long, that no neighbouring word extends.  Its
period is the smallest that fits.  All runs are found, whatever their period:

* Short periods are scanned directly, one comparison of the text with itself per lag.
* Longer ones are sought at doubling scales.  At each scale a sliding window picks its
  smallest hash of some consecutive words, a minimizer.  Windows one period apart hold
  the same words inside a run and so pick equal minimizers one period apart; such pairs
  are the seeds from which matches are extended word by word.  Where a shorter period
  makes a minimizer recur in nearly every window, the first and the last of the series
  stand for all of it.

A run always holds some ``REPEATED`` words twice.  Most texts have no such words, which
is found for many texts at once, so only the others are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_package

LEAST_WORDS = 12
SHORT = 8  # periods below this are scanned directly; a power of two
REPEATED = 6  # consecutive words that occur twice in any run: LEAST_WORDS / 2
BATCH_WORDS = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _stretches(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true values start and end."""
    at = np.flatnonzero(hit)
    new = np.flatnonzero(np.diff(at) > 1)
    return at[np.append(0, new + 1)] if len(at) else at, at[np.append(new, len(at) - 1)] + 1 if len(at) else at


def _window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places that some window of ``window`` hashes (a power of two) has as its
    smallest, the first of equal ones."""
    if len(hashes) < window:
        return np.empty(0, "i8")
    least, at, width = hashes, np.arange(len(hashes)), 1
    while width < window:
        one, other = least[:-width], least[width:]
        later = other < one
        least, at, width = np.where(later, other, one), np.where(later, at[width:], at[:-width]), 2 * width
    return np.unique(at)


def _seeds(words: np.ndarray, hashes: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal minimizers from ``shortest`` to below ``2 * shortest`` apart: the
    earlier place and the distance."""
    at = _window_minima(hashes, window)
    at = at[np.lexsort((at, hashes[at]))]
    value = hashes[at]
    near = (value[1:] == value[:-1]) & (np.diff(at) < window)  # goes on with a series
    starts, ends = _stretches(near)
    ends_of_runs, values, places, lags = [], [], [], []
    before = None  # the last place and the minimizer of the series before
    for first, last in zip(starts.tolist(), ends.tolist(), strict=True):
        period = int(at[first + 1] - at[first])
        start, end = _match(words, int(at[first]), period)
        end += period
        ends_of_runs += [start, end - 1]
        values += [value[first]] * 2
        if before and before[1] == value[first] and start <= before[0] + 1:
            # Two runs side by side match at every distance that brings them in step.
            place = before[0]
            step = np.arange((at[first] - before[2]) % period, end - place, period)
            step = step[(step >= shortest) & (step < 2 * shortest)]
            places.append(np.full(len(step), place))
            lags.append(step)
        before = (end - 1, value[first], int(at[last]))
    inner = (np.append(False, near) & np.append(near, False))[: len(at)]
    at, value = np.append(at[~inner], np.array(ends_of_runs, "i8")), np.append(value[~inner], np.array(values, "u8"))
    order = np.lexsort((at, value))
    at, value = at[order], value[order]
    step = 1
    while step < len(at):
        apart = at[step:] - at[:-step]
        near = (value[step:] == value[:-step]) & (apart < 2 * shortest)
        if not near.any():
            break
        found = near & (apart >= shortest)
        places.append(at[:-step][found])
        lags.append(apart[found])
        step += 1
    return np.concatenate([*places, at[:0]]), np.concatenate([*lags, at[:0]])


def _match(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` in which each word equals the one ``lag`` later."""
    end, size = at, 64
    while end < len(words) - lag:
        part = words[end : end + size]
        later = words[end + lag : end + lag + size]
        differ = part[: len(later)] != later
        if differ.any():
            end += int(differ.argmax())
            break
        end, size = end + len(later), 2 * size
    start, size = at, 64
    while start > 0:
        low = max(0, start - size)
        differ = words[low:start] != words[low + lag : start + lag]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, size = low, 2 * size
    return start, end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of an array of word numbers: start, length and period, in order."""
    found: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, lag: int) -> None:  # words start to end match lag later
        if end - start >= max(lag, LEAST_WORDS - lag):
            key = (start, end + lag - start)
            found[key] = min(lag, found.get(key, lag))

    for lag in range(1, min(SHORT, len(words) // 2 + 1)):
        starts, ends = _stretches(words[lag:] == words[:-lag])
        long = ends - starts >= max(lag, LEAST_WORDS - lag)
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            add(start, end, lag)
    hashes, span = words.astype("u8") * _MIX, 1  # of ``span`` consecutive words
    shortest = SHORT
    while 2 * shortest <= len(words):
        window = shortest // 8
        while span < 2 * window:
            hashes = (hashes[:-span] ^ (hashes[:-span] >> np.uint64(29))) * _MIX + hashes[span:]
            span *= 2
        places, lags = _seeds(words, hashes, window, shortest)
        # A match long enough spans half a period on one side of its seed.
        half, last = (lags + 1) // 2, len(words) - 1
        probe = lambda at: words[np.clip(at, 0, last)] == words[np.clip(at + lags, 0, last)]
        ahead = (places + half - 1 + lags <= last) & probe(places + half - 1) & probe(places + half // 2)
        behind = (places >= half) & probe(places - half) & probe(places - half // 2)
        places, lags = places[ahead | behind], lags[ahead | behind]
        order = np.lexsort((places, lags))
        known, until = 0, -1
        for at, lag in zip(places[order].tolist(), lags[order].tolist(), strict=True):
            if lag != known or at >= until:
                start, until = _match(words, at, lag)
                known = lag
                add(start, until, lag)
        shortest *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _with_repeats(words: np.ndarray, text: np.ndarray) -> set[int]:
    """The texts in which some REPEATED consecutive words occur twice; ``text`` says to
    which one each word belongs."""
    size = len(words) - REPEATED + 1
    if size < 2:
        return set()
    mixed = text[:size].astype("u8") * _MIX
    for k in range(REPEATED):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ words[k : k + size].view("u8")) * _MIX
    order = np.argsort(mixed)
    again = order[1:][mixed[order[1:]] == mixed[order[:-1]]]
    return set(text[again].tolist())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        words = np.fromiter((hash(w) for t in texts for w in t), "i8")
        sizes = [len(t) for t in texts]
        starts = np.cumsum([0, *sizes])
        runs, collapsed = [[] for _ in texts], [b" ".join(t) for t in texts]
        for k in _with_repeats(words, np.repeat(np.arange(len(texts)), sizes)):
            found = find_runs(words[starts[k] : starts[k + 1]])
            if found:
                kept = np.ones(sizes[k], bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                runs[k] = [{"start": a, "length": n, "period": p} for a, n, p in found]
                collapsed[k] = b" ".join([texts[k][at] for at in np.flatnonzero(kept).tolist()])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append((text.as_py() or "").encode().split())
            size += len(texts[-1])
            if size > BATCH_WORDS:
                yield searched(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield searched(ids, texts)


def mark_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its text without the repetitions.

    Words are what lies between ASCII white space.  Returns one row per input row:
    doc_id, ``runs`` (start as a word number from 0, length, period; in order of start) and
    ``collapsed``, the words joined by single spaces, of each run only the first period.
    A null or empty text has no runs and collapses to an empty text.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the longest one (of equal ones the first,
    then that of smallest period), and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(
        a["length"] != b["length"], b["length"] - a["length"]).when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int")), 1)
    longest = F.when(F.size("runs") > 0, longest)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return mark_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("longest"), lines.alias("lines")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("lines") > 0, F.concat(F.array_join("lines", "\n"), F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
