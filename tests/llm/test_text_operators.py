"""The text operators against plain Python versions of what they compute, on small
made-up tables with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from actibin.llm import (
    char_ngrams,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    line_quality,
    packing,
    sharding,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, digest string, row_key int"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "ze", "ro", "li") for b in ("na", "ske", "dor", "vu", "pim", "ty")]


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, odd texts, a repeated row."""
    base = prose(1, 400)
    texts = [base, base, base.replace(" ", "\n \t", 3), base + " extra", None, "", " ", "One.", "one two", prose(2, 30000)]
    rows = [(k, t, "x", k) for k, t in enumerate(texts)] + [(k, prose(k, 60), None, None) for k in range(20, 40)]
    rows += [(3, texts[3], "x", 3), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_exact_copies(docs, nothing):
    even = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for r in docs.collect():
        groups.setdefault(even(r.text), []).append(r.doc_id)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    got = rows_of(exact_dedup.label_copies(docs))
    expected = [(i, first[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted((r[:3] + r[4:] for r in got), key=key) == sorted(expected, key=key)
    assert sum(r[3] for r in got) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(even(r.text) for r in kept.collect()) == sorted(groups)
    assert exact_dedup.label_copies(nothing).count() == 0


def test_shards_hold_all_rows_in_gapless_slots(docs, nothing):
    got = sharding.shuffle_to_shards(docs, shards=3, bucket_bytes=4000).collect()
    assert sorted(map(str, (tuple(r.doc) for r in got))) == sorted(map(str, rows_of(docs)))
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    again = sharding.shuffle_to_shards(docs.repartition(5), shards=3, bucket_bytes=4000).collect()
    placed = lambda rows: sorted(str((r.shard, tuple(r.doc))) for r in rows)
    assert placed(got) == placed(again)
    assert sharding.shuffle_to_shards(nothing).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(2000).select("id", sharding.shard_of("id", 5).alias("a"), sharding.shard_of("id", 6).alias("b"))
    moved = [(r.a, r.b) for r in ids.collect() if r.a != r.b]
    assert moved and {b for _, b in moved} == {5}


@pytest.mark.parametrize("broadcast", [True, False])
def test_contamination_equals_comparing_all_windows(spark, docs, nothing, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
    long, other = prose(1, 400).split(), prose(25, 60).split()
    items = [
        (1, " ".join(long[50:75]).upper()),
        (2, "prefix " + ", ".join(other[5:15]) + "! suffix"),
        (3, "ONE. Two"),
        (4, None),
        (5, "..."),
        (6, " ".join(long[200:209]) + " broken"),
        (7, " ".join(long[60:80])),
    ]
    tests = spark.createDataFrame(items, "item_id long, text string")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(fold))
    expected = set()
    for doc_id, text in {(r.doc_id, r.text) for r in docs.collect()}:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            item_words = words(item_text)
            n = min(10, len(item_words))
            windows = {tuple(item_words[k : k + n]) for k in range(len(item_words) - n + 1)} if n else set()
            for k in range(len(own) - n + 1) if n else []:
                if tuple(own[k : k + n]) in windows:
                    found.add(str(item))
                    hit.update(range(k, k + n))
        named = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.add((doc_id, len(own), len(hit), len(found), named, bool(hit)))
    got = decontamination.contamination(docs, tests)
    assert set(rows_of(got)) == expected and got.count() == docs.count()
    assert any(r[5] for r in expected)
    assert decontamination.contamination(nothing, tests).count() == 0
    assert not any(r.contaminated for r in decontamination.contamination(docs, tests.limit(0)).collect())


def test_similar_texts_equal_comparing_all_pairs(docs, nothing, monkeypatch):
    monkeypatch.setenv("PYTHONHASHSEED", "0")  # hashes are only compared within this process
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: set(jaccard_join.shingles(r.text).tolist()) for r in rows}
    first = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                first[i] = min(first[i], first[j])
    got = jaccard_join.similar_texts(docs)
    assert {(r.doc_id, r.class_id) for r in got.collect() if r.doc_id is not None} == set(first.items())
    assert got.count() == docs.count()
    kept = jaccard_join.drop_similar(docs)
    assert {r.doc_id for r in kept.collect()} == {None, *first.values()} and kept.columns == docs.columns
    assert jaccard_join.similar_texts(nothing).count() == 0


def edited(words: list[str], places: range, name: str) -> list[str]:
    """``words`` with a new word at each place."""
    return [f"{name}{k}" if k in places else w for k, w in enumerate(words)]


def test_texts_with_closer_versions_stay_linked(spark, monkeypatch):
    monkeypatch.setenv("PYTHONHASHSEED", "0")  # hashes are only compared within this process
    texts = []
    for family in range(12):
        one = prose(100 + family, 1000).split()
        other = edited(one, range(0, 100, 5), "far")
        for base in (one, other):  # 0.82 to each other; versions of either are 0.87 to their base
            start = 200 if base is one else 600
            versions = [edited(base, range(start + 75 * k, start + 75 * k + 70, 5), f"v{k}x") for k in range(5)]
            texts += [" ".join(t) for t in (base, *versions)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.similar_texts(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k - k % 12 for k in range(len(texts))}


def test_pairs_in_a_large_family_of_one_template_are_found(spark, monkeypatch):
    monkeypatch.setenv("PYTHONHASHSEED", "0")  # hashes are only compared within this process
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    monkeypatch.setattr(jaccard_join, "TOKEN_BLOCK", 20)
    template, texts = prose(7, 600).split(), []
    for k in range(200):  # 0.79 to each other, but 0.83 within a pair
        both = edited(template, range(5, 20, 5), f"both{k}x")
        texts += [" ".join(edited(both, range(100, 155, 5), f"{name}{k}x")) for name in ("one", "other")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.similar_texts(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k - k % 2 for k in range(len(texts))}


def test_links_count_every_similar_text(spark, monkeypatch):
    monkeypatch.setenv("PYTHONHASHSEED", "0")  # hashes are only compared within this process
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    monkeypatch.setattr(jaccard_join, "TOKEN_BLOCK", 15)
    base = prose(8, 500).split()
    texts = [" ".join(edited(base, range(30 * (k % 12), 30 * (k % 12) + 5 * (k % 9), 5), f"v{k}x")) for k in range(40)]
    sets = [frozenset(jaccard_join.shingles(t).tolist()) for t in texts]  # five are the same
    expected = {i: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in set(sets)) for i, a in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in jaccard_join.similar_texts(docs).collect()} == expected
    assert len(set(expected.values())) > 3


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 70)], "one long, other long")
    found = dict(rows_of(jaccard_join.components(links)))
    assert found == {k: 0 for k in range(41)} | {90: 70, 70: 70}


def test_packing_keeps_ids_and_fills_sequences(docs, nothing):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, size=64).collect()
    expected = []
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = [ids[k : k + 64] for k in range(0, len(ids), 64)]
        expected += [(r.doc_id, k, 64 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)]
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, expected))
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    first_fit: list[int] = []
    for n in sorted((r.length for r in got), reverse=True):
        at = next((k for k, room in enumerate(first_fit) if room >= n), len(first_fit))
        first_fit[at:] = [first_fit[at] - n, *first_fit[at + 1 :]] if at < len(first_fit) else [64 - n]
    assert len(sequences) <= len(first_fit)
    assert packing.pack_documents(nothing, path).count() == 0


def test_word_ids_equal_the_tokenizer_on_odd_words():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    tokenizer = Tokenizer.from_file(path)
    odd = "It's A.B., 12,5 km... ΟΔΟΣ Straße ÉTÉ été İx á. \x1cb <|endoftext|> don't,, . , 中文字。 ª² naïve \u0958x"
    for text in (odd, odd.upper(), odd.replace(" ", "\n"), "  x  "):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.document(text), "<u4").tolist() == [*ids, 0]


def test_packing_finds_perfect_fillings():
    lengths = np.array([60, 40, 70, 30, 50, 25, 25, 99, 1, 100])
    sequence, _ = packing.pack(lengths, 100)
    assert np.bincount(sequence, lengths).tolist() == [100] * 5
    assert packing.complete(10, [3, 4, 5, 7], dict.fromkeys([3, 4, 5, 7], 1)) == [7, 3]


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages; one payload holds what separates records.
    pages = [(5, "http://b.org/x?b=2&a=1", "<p>ä</p>"), (2, "http://www.a.org/", "<p>ä</p>"), (7, None, None), (8, "::[", "")]
    pages += [(9, "http://a.org/ y", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\ny"), (10, "http://a.org/z", "long " * (7 << 20))]
    from pyspark.sql import functions as F

    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(table, str(tmp_path / "w"), F.lit("2024-05-01 00:00:00").cast("timestamp"))
    got = warc.read_index(spark, str(tmp_path / "w")).collect()
    body = {i: (h or "").encode() for i, _, h in pages}
    first = {b: min(i for i in body if body[i] == b) for b in body.values()}
    for r in got:
        b = body[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[b] == r.page_id else ("revisit", first[b]))
        with open(urlsplit(r.file).path, "rb") as f:  # any gzip reader can fetch one record
            f.seek(r.offset)
            record = gzip.decompress(f.read(r.length))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith((b if r.record_type == "response" else b"") + b"\r\n" * 2)
    keys = [(r.url_key, r.timestamp, r.page_id) for r in got]
    assert len(got) == len(pages) and keys == sorted(keys)


def test_merge_of_sorted_runs():
    draw = np.random.default_rng(3)
    for _ in range(200):
        runs = [sorted(draw.integers(0, 9, draw.integers(0, 6)).tolist()) for _ in range(draw.integers(0, 9))]
        assert list(warc.merge_runs(runs, key=lambda x: x)) == sorted(sum(runs, []))


def test_known_licenses_despite_spelling(spark, nothing):
    mit = next(t for n, t in license_scan.LICENSE_TEXTS if n == "MIT")
    texts = [
        "Copyright (c) 2020 Made-up Name\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence"),
        f"{prose(1, 9)}\nreleased under the MIT licence\n{prose(2, 9)}",
        mit + " not",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = license_scan.scan_licenses(docs, license_scan.known_licenses(spark))
    assert {r.doc_id: (r.text_license, r.line_licenses) for r in got.collect()} == {
        0: (["MIT"], []), 1: ([], ["MIT"]), 2: ([], []), 3: ([], []), 4: ([], [])
    }
    assert license_scan.scan_licenses(nothing, license_scan.known_licenses(spark)).count() == 0


def test_common_licenses_and_further_ones(spark):
    folder = Path(license_scan.__file__).parent / "licenses"
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"]
    texts = [(folder / f"{n}.txt").read_text("utf-8").upper().replace("\n", "\r\n  ") for n in names]
    notices = {"This project is licensed under the Mozilla Public License 2.0.": "MPL-2.0", "Released under GPLv3": "GPL-3.0"}
    docs = [*texts, *(f"{prose(1, 5)}\n{n}\n{prose(2, 5)}" for n in notices), "Made-up terms, for this test."]
    further = spark.createDataFrame([("Made-up", "made-up terms for this test")], "license string, text string")
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = license_scan.scan_licenses(docs, license_scan.known_licenses(spark, further)).orderBy("doc_id").collect()
    assert [r.text_license for r in got] == [*([n] for n in names), [], [], ["Made-up"]]
    assert [r.line_licenses for r in got[len(names) : -1]] == [[n] for n in notices.values()]


@pytest.fixture(scope="module")
def labelled_docs(spark):
    """Made-up documents in two made-up languages; some insult, some shout."""
    rows = []
    for k in range(600):
        text, toxic, good = prose(k, 80), k % 5 == 0, k % 4 != 1
        if k % 2:
            text = text[::-1]
        if toxic:
            text = text.replace(" ", " grobulent ", 2)
        if not good:
            text = "\n".join(f"{line.upper()}!!" for line in text.split(" ")[::7])
        rows.append((k, text, "de" if k % 2 else "en", int(toxic), int(good)))
    rows += [(1000, None, "en", 0, 1), (1001, "", None, 0, 1), (1002, "12 34", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int").repartition(3)


@pytest.mark.parametrize("model", ["toxic", "quality", "lang"])
def test_samples_are_drawn_by_all_tasks(labelled_docs, tmp_path, model):
    def noted(batches):
        from pyspark import TaskContext

        task = TaskContext.get()
        (tmp_path / f"{task.stageId()}-{task.partitionId()}").touch()
        yield from batches

    rows = labelled_docs.where("text is not null and lang is not null").mapInArrow(noted, labelled_docs.schema)
    if model == "lang":
        language_id.train(rows.select("text", "lang"))
    else:
        train = toxicity.train if model == "toxic" else line_quality.train
        train(rows.where(f"{model} is not null").selectExpr("text", f"{model} AS label"))
    stages = {}
    for name in tmp_path.iterdir():
        stages.setdefault(name.name.split("-")[0], []).append(name)
    assert stages and all(len(tasks) == 3 for tasks in stages.values())


@pytest.mark.parametrize("model, label", [(toxicity.score_toxicity, "toxic"), (line_quality.score_quality, "quality")])
def test_classifiers_on_held_out_rows(labelled_docs, model, label):
    truth = {r.doc_id: r[label] for r in labelled_docs.collect()}
    got = model(labelled_docs, labelled_docs.select("doc_id", label)).collect()
    unseen = [r for r in got if r.held_out and r.doc_id < 1000]
    assert len(got) == len(truth) and all(0 <= r.score <= 1 for r in got)
    assert len(unseen) > 100 and np.mean([r.predicted == truth[r.doc_id] for r in unseen]) > 0.97
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert model(labelled_docs, labelled_docs.select("doc_id", label).limit(0)).count() == len(truth)
    assert model(labelled_docs.limit(0), labelled_docs.select("doc_id", label)).count() == 0


def test_languages_on_held_out_rows(labelled_docs):
    truth = {r.doc_id: r.lang for r in labelled_docs.collect()}
    got = {r.doc_id: r for r in language_id.identify_languages(labelled_docs).collect()}
    unseen = [r for r in got.values() if r.held_out and r.doc_id < 1000]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in unseen]) > 0.97
    assert {got[k].lang_pred for k in (1000, 1001, 1002)} == {"und"}
    assert language_id.identify_languages(labelled_docs.limit(0)).count() == 0


def test_chain_marginals_equal_enumeration():
    unary, stay = np.array([[0.3], [-1.0], [0.7]]), np.array([0.4, 0.9])
    weight = {}
    for code in range(8):
        y = [code >> t & 1 for t in range(3)]
        weight[tuple(y)] = np.exp(sum(unary[t, 0] * y[t] for t in range(3)) + sum(stay[a] for a, b in zip(y, y[1:]) if a == b))
    total = sum(weight.values())
    good, same = line_quality.marginals(unary, np.array([3]), stay)
    assert np.allclose(good[:, 0], [sum(w for y, w in weight.items() if y[t]) / total for t in range(3)])
    for kind in (0, 1):
        pairs = sum(w * sum(a == b == kind for a, b in zip(y, y[1:])) for y, w in weight.items())
        assert np.isclose(same[0, kind], pairs / total)


def test_ngram_document_counts(spark):
    docs = spark.createDataFrame([("ab", 0), ("AB", 1), ("b", 1), (None, 0)], "text string, g int").repartition(2)
    counts = char_ngrams.document_counts(docs, docs.g, (1,), 12).collect()
    assert json.dumps(sorted((r.none, r.some) for r in counts)) == "[[1, 1], [1, 2], [2, 2]]"
