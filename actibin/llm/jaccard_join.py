"""Find texts whose word shingles overlap, with a chosen-path similarity join.

Texts are sets of five-word shingles.  Similar are those with a Jaccard
similarity of at least 0.8.  Each set is embedded as ``TOKENS`` tokens, of which two
sets share about as large a part as their similarity.  A run splits all sets
recursively: a set goes on along each of its tokens that the path so far samples,
1 / 0.8 of them on average, so similar sets keep meeting while others part.  After two
steps the sets on a path are compared by brute force, large groups block against
block.  ``RUNS`` independent runs together find a pair of similarity 0.8 with a chance
of 0.998, and closer pairs more surely, whatever the size of the group.

Equal sets are one class from the start.  Within a block, every pair of sets that may
be similar is compared in full, and only then are the links thinned to those that
connect what is similar.  Within a class, all pairs are then counted where they are
compared, so no table of pairs is made.  Large groups are first compared with one of
their texts: what that connects, or shows to be similar by the triangle inequality,
needs no comparison of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..shipping import ship_package
from .common import cut, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RUNS = 10
TOKENS = 128
STEPS = 2
BLOCK = 300  # full sets compared at a time
TOKEN_BLOCK = 3000  # embedded sets compared at a time; each takes 256 bytes
POSSIBLE = 0.6  # estimate from which full sets are compared; similar ones fall below it in 1 of 10 million cases
MOST_BROADCAST = 1_000_000

_WORD = re.compile(r"\w+")
_random = np.random.default_rng(20160501)
_FACTORS = _random.integers(1, 1 << 32, TOKENS, dtype="u4") | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, TOKENS, dtype="u4")
_PLACES = _random.integers(0, 1 << 63, TOKENS, dtype="u8")


def shingles(text: str | None) -> np.ndarray:
    """The set of hashed shingles of a text, sorted.  A shorter text is one
    shingle of all its words; a text without words has none."""
    if "PYTHONHASHSEED" not in os.environ:
        raise RuntimeError("PYTHONHASHSEED must be set so that all workers hash words alike")
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, "u4")
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - size + 1, "u8")
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype("u4"))


def embed(shingled: np.ndarray) -> np.ndarray:
    """TOKENS 16-bit tokens: parts of the smallest hash under as many functions."""
    least = np.full(TOKENS, 0xFFFFFFFF, "u4")
    for at in range(0, len(shingled), 4096):
        part = shingled[at : at + 4096]
        least = np.minimum(least, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1))
    return (least * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype("u2")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([f.tobytes() for f in found], pa.binary())], ["text_id", "shingles"]
        )


def _embedded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        found = [shingles(t.as_py()) for t in batch.column(1)]
        identity = [hashlib.blake2b(f.tobytes(), digest_size=16).digest() if len(f) else None for f in found]
        tokens = [embed(f).tobytes() if len(f) else None for f in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(identity, pa.binary()), pa.array(tokens, pa.binary())],
            ["doc_id", "identity", "tokens"],
        )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take each set STEPS further along the tokens that its path samples."""
    limit = np.uint64((1 << 32) / (SIMILARITY * TOKENS))
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            path = part.column(0).to_numpy().view("u8")
            tokens = np.frombuffer(b"".join(part.column(2).to_pylist()), "u2").reshape(-1, TOKENS)
            tokens = (tokens + _PLACES) * np.uint64(0xBF58476D1CE4E5B9)
            row = np.arange(len(path))
            for _ in range(STEPS):
                onward = (path[:, None] ^ tokens[row]) * np.uint64(0x94D049BB133111EB)
                onward ^= onward >> np.uint64(31)
                here, token = np.nonzero((onward * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) < limit)
                path, row = onward[here, token], row[here]
            yield pa.RecordBatch.from_arrays([pa.array(path.view("i8")), part.column(1).take(pa.array(row))], ["path", "text_id"])


def similar_pairs(sets: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """Which of the sets are similar, as a symmetric matrix.

    Sets of side 0 are compared with each other, those of side 1 only with side 2.
    """
    one, other = np.flatnonzero(side < 2), np.flatnonzero(side != 1)
    sizes = np.array([len(s) for s in sets])
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    first = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(first) - 1
    common = np.bincount(column)[column] > 1
    row, column = row[common], np.cumsum(first[common]) - 1
    shared = np.zeros((len(one), len(other)), "f4")
    for at in range(0, column[-1] + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [at, at + 4096]))
        present = np.zeros((len(sets), min(4096, column[-1] + 1 - at)), "f4")
        present[row[here], column[here] - at] = 1
        shared += present[one] @ present[other].T
    similar = np.zeros((len(sets), len(sets)), bool)
    shared = shared.astype("f8")
    similar[np.ix_(one, other)] = shared >= SIMILARITY * (sizes[one][:, None] + sizes[other] - shared)
    np.fill_diagonal(similar, False)
    return similar | similar.T


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a symmetric matrix that connect all that its pairs connect."""
    links, seen = [], np.zeros(len(similar), bool)
    for start in range(len(similar)):
        ahead = [] if seen[start] else [start]
        seen[start] = True
        while ahead:
            k = ahead.pop()
            near = np.flatnonzero(similar[k] & ~seen).tolist()
            seen[near] = True
            links += [(k, j) for j in near]
            ahead += near
    return links


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Rows in order of block as tables that end with a block, and where each
    block of two rows or more lies in them."""

    def spans(table: pa.Table) -> list[slice]:
        block = table["block"].to_numpy()
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist()
        return [slice(a, b) for a, b in zip(starts, [*starts[1:], len(block)], strict=True) if b - a > 1]

    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        if not table.num_rows:
            continue
        last = table["block"].to_numpy()
        whole = int(np.searchsorted(last, last[-1]))  # the last block may go on in the next batch
        rest = table.slice(whole)
        if whole:
            yield table.slice(0, whole), spans(table.slice(0, whole))
    if rest:
        yield rest, spans(rest)


def _resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (block, side, text_id, tokens) that may be similar to another of their block,
    as groups that such resemblances connect."""
    for table, spans in _whole_blocks(batches):
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), "u2").reshape(-1, TOKENS)
        side, ids, block = table["side"].to_numpy(), table["text_id"].to_numpy(), table["block"].to_numpy()
        group, keep = np.arange(len(tokens)), np.zeros(len(tokens), bool)
        for span in spans:
            here, sides, kept, groups = tokens[span], side[span], keep[span], group[span]
            one, other = np.flatnonzero(sides < 2), np.flatnonzero(sides != 1)
            facing = here[other]
            for k in one:
                near = other[(facing == here[k]).sum(axis=1) >= POSSIBLE * TOKENS]
                near = near[near != k]
                if len(near):
                    kept[near] = kept[k] = True
                    joined = np.unique(np.append(groups[near], groups[k]))
                    if len(joined) > 1:
                        groups[np.isin(groups, joined)] = joined[0]
        columns = [block[keep], ids[group[keep]], side[keep], ids[keep]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "named", "side", "text_id"])


def _block_sets(table: pa.Table, span: slice) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), "u4") for s in table["shingles"][span]]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar sets of each block (block, side, text_id, shingles)."""
    for table, spans in _whole_blocks(batches):
        ids, side, found = table["text_id"].to_numpy(), table["side"].to_numpy(), set()
        for span in spans:
            own = ids[span].tolist()
            links = spanning_links(similar_pairs(_block_sets(table, span), side[span]))
            found.update((min(own[i], own[j]), max(own[i], own[j])) for i, j in links)
        one, other = zip(*found, strict=True) if found else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(other, pa.int64())], ["one", "other"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets of its block each set is similar to."""
    for table, spans in _whole_blocks(batches):
        side, found = table["side"].to_numpy(), np.zeros(table.num_rows, "i8")
        for span in spans:
            found[span] = similar_pairs(_block_sets(table, span), side[span]).sum(axis=1)
        yield pa.RecordBatch.from_arrays([table["text_id"].combine_chunks(), pa.array(found)], ["text_id", "n_links"])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the sets of side 1 are similar to the one set of side 2 in their block, and
    whether they are so close to it that any two such sets are similar."""
    for table, spans in _whole_blocks(batches):
        ids, side, found = table["text_id"].to_numpy(), table["side"].to_numpy(), []
        for span in spans:
            sets, last = _block_sets(table, span), int(np.argmax(side[span]))
            for text_id, one in zip(ids[span].tolist(), sets, strict=True):
                shared = len(np.intersect1d(one, sets[last], assume_unique=True))
                either = len(one) + len(sets[last]) - shared
                found.append((text_id, shared >= SIMILARITY * either, shared >= (1 + SIMILARITY) / 2 * either))
            del found[last - len(sets)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        types = (pa.int64(), pa.bool_(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["text_id", "similar", "close"])


def _in_blocks(blocks: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """``blocks`` with a column of ``texts``, each block whole in one task."""
    rows = blocks.join(texts, "text_id").select("block", "side", "text_id", column)
    return rows.repartition("block").sortWithinPartitions("block", "text_id")


def _parts(groups: DataFrame, most: int) -> DataFrame:
    return groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"), F.count(F.lit(1)).alias("size"))


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("text_id", F.lit("part")), parts)


def _each(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))


def _faced(one: DataFrame, other: DataFrame, most: int) -> DataFrame:
    """Blocks in which every text of ``one`` (group, text_id) faces every text that ``other``
    has of the same group, each pair once, about ``most`` of each at a time."""
    ones, others = (_parts(texts, most).select("group", F.col("parts").alias(name)) for texts, name in ((one, "ones"), (other, "others")))
    sizes = ones.join(others, "group")
    ones = one.join(sizes, "group").select("group", "text_id", _part("ones").alias("a"), _each("others").alias("b"), F.lit(1).alias("side"))
    others = other.join(sizes, "group").select("group", "text_id", _each("ones").alias("a"), _part("others").alias("b"), F.lit(2).alias("side"))
    return ones.unionByName(others).select(F.xxhash64("group", "a", "b", F.lit("faced")).alias("block"), "side", "text_id")


def _dealt(groups: DataFrame, most: int) -> DataFrame:
    """Blocks (block, side, text_id) in which any two texts of a group (group,
    text_id) are compared exactly once.

    A group is cut into parts of about ``most`` texts.  Each part is a block, and so are
    any two parts, which then face each other as sides 1 and 2.
    """
    sizes, part = _parts(groups, most), _part("parts")
    faced = groups.join(sizes.where("size > 1"), "group").select(
        "group", "text_id", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("facing")
    )
    return faced.select(
        F.xxhash64("group", F.least("part", "facing"), F.greatest("part", "facing")).alias("block"),
        F.expr("CASE WHEN part = facing THEN 0 WHEN part < facing THEN 1 ELSE 2 END").alias("side"),
        "text_id",
    )


def _meeting(texts: DataFrame) -> DataFrame:
    """Groups (group, text_id) of ``texts`` (text_id, tokens) that meet on a path.

    Paths with the same first text, in a random order of texts, are one group: where
    many texts are alike, the runs find nearly the same ones again.
    """
    seeds = F.transform(F.sequence(F.lit(1), F.lit(RUNS)), lambda r: F.xxhash64(r))
    paths = texts.select(F.explode(seeds).alias("path"), "text_id", "tokens")
    paths = cut(paths.mapInArrow(_split, "path long, text_id long"))
    first = F.min(F.xxhash64("text_id", F.lit("first"))).alias("group")
    met = paths.groupBy("path").agg(first, F.count(F.lit(1)).alias("size")).where("size > 1")
    return cut(paths.join(met, "path").select("group", "text_id").distinct())


def _full_sets(docs: DataFrame, text_ids: DataFrame) -> DataFrame:
    """The shingle sets of some texts: text_id, shingles."""
    needed = cut(text_ids.select(F.col("text_id").alias("doc_id")).distinct())
    if needed.count() <= MOST_BROADCAST:  # rows of an id
        needed = F.broadcast(needed)
    sets = docs.join(needed, "doc_id", "left_semi").mapInArrow(_sets, "text_id long, shingles binary")
    return cut(sets.dropDuplicates(["text_id"]))


def _links(docs: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (one, other) that connect all similar ``texts`` (text_id, tokens), and
    the shingle sets (text_id, shingles) of those linked.

    Every text of a group is first compared with the group's first text.  The links found
    in all groups connect most of what is similar, so only the texts of a group outside
    its largest connected part go on to be compared with all.
    """
    def likely(blocks: DataFrame) -> DataFrame:
        near = _in_blocks(blocks, texts, "tokens").mapInArrow(_resembling, "block long, named long, side int, text_id long")
        near = cut(near.select(F.xxhash64("block", "named").alias("group"), "side", "text_id"))
        within, one, other = (near.where(F.col("side") == side).drop("side") for side in (0, 1, 2))
        return cut(_dealt(within, BLOCK).unionByName(_faced(one, other, BLOCK)))

    def linked(blocks: DataFrame, sets: DataFrame) -> DataFrame:
        return cut(_in_blocks(blocks, sets, "shingles").mapInArrow(_linked, "one long, other long").distinct())

    groups = _meeting(texts)
    leads = F.xxhash64("text_id", F.lit("first")) == F.col("group")  # groups are named after their first text
    firsts, members = groups.where(leads), groups.where(~leads)
    near = likely(_faced(members, firsts, TOKEN_BLOCK))
    sets = _full_sets(docs, near)
    links = linked(near, sets)
    parts = components(links).select(F.col("id").alias("text_id"), F.col("class_id").alias("part"))
    members = cut(members.join(parts, "text_id", "left").withColumn("part", F.coalesce("part", "text_id")))
    sizes = members.groupBy("group", "part").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("group").agg(F.max_by("part", F.struct("size", "part")).alias("largest"))
    members = cut(members.join(largest, "group").select("group", "text_id", (F.col("part") == F.col("largest")).alias("tied")))
    tied, others = members.where("tied").drop("tied"), members.where("not tied").drop("tied")
    near = likely(_dealt(others, TOKEN_BLOCK).unionByName(_faced(others, tied, TOKEN_BLOCK)))
    sets = cut(sets.unionByName(_full_sets(docs, near.join(sets, "text_id", "left_anti"))))
    return cut(links.unionByName(linked(near, sets)).distinct()), sets


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (one, other): id, class_id (its smallest id).

    Larger neighbours, then smaller ones, are tied to the smallest id in sight
    until nothing changes; rounds grow with the logarithm of the longest chain.
    """
    state, now = None, cut(links.select(F.greatest("one", "other").alias("id"), F.least("one", "other").alias("to")).where("id != to").distinct())
    while True:
        mark = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(id, to))")).first()
        if mark == state:
            return now.select("id", F.col("to").alias("class_id")).union(now.select("to", "to").distinct())
        state = mark
        both = now.union(now.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least")).select("id", F.least("id", "least").alias("least"))
        larger = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "id").select(F.explode(F.array("id", "to")).alias("id"), F.col("least").alias("to"))
        now = cut(smaller.where("id != to").distinct())


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Rows (doc_id, identity), their different texts (identity, text_id, n_equal), the
    classes (text_id, class_id) of texts with links, and the shingle sets of these."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = cut(docs.mapInArrow(_embedded, "doc_id long, identity binary, tokens binary"))
    equal = cut(
        rows.where("identity is not null")
        .groupBy("identity")
        .agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("n_equal"), F.max("tokens").alias("tokens"))
    )
    links, sets = _links(docs, equal.where("text_id is not null").select("text_id", "tokens"))
    classes = components(links).select(F.col("id").alias("text_id"), "class_id")
    return rows.drop("tokens"), equal.drop("tokens"), classes, sets


def _link_counts(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """How many others each text of a class (text_id, class_id) is similar to: text_id, n_links.

    Distances obey the triangle inequality, so texts within half the allowed distance of
    the class's first text are all similar to one another and are counted without being
    compared.  Only the others are compared with all texts of the class.
    """
    groups = classes.select(F.col("class_id").alias("group"), "text_id")
    firsts, members = groups.where("text_id = group"), groups.where("text_id != group")
    measured = _in_blocks(_faced(members, firsts, BLOCK), sets, "shingles").mapInArrow(_measured, "text_id long, similar boolean, close boolean")
    members = cut(members.join(measured, "text_id"))
    close, others = (members.where(c).select("group", "text_id") for c in ("close", "not close"))
    blocks = _dealt(others, BLOCK).unionByName(_faced(others, close, BLOCK))
    compared = _in_blocks(blocks, sets, "shingles").mapInArrow(_counted, "text_id long, n_links long")
    with_first = members.where("similar")
    return (
        compared.union(with_first.select("text_id", F.lit(1)))
        .union(with_first.groupBy("group").count())
        .union(close.join(close.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("n")), "group").select("text_id", "n"))
        .groupBy("text_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def similar_texts(docs: DataFrame) -> DataFrame:
    """Put every document in the class of the texts it is linked to.

    Returns one row per input row: doc_id, class_id (smallest doc_id of the class),
    n_links (different texts that its text is similar to) and n_equal (documents with
    the same shingles, itself included).  A text without words, null included, is a
    class of its own.
    """
    rows, equal, classes, sets = _classes(docs)
    texts = equal.join(classes, "text_id", "left").join(_link_counts(classes, sets), "text_id", "left")
    return rows.join(texts, "identity", "left").select(
        "doc_id",
        F.coalesce("class_id", "text_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_equal", F.lit(1)).alias("n_equal"),
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id; all columns
    unchanged.  Rows without an id stay."""
    rows, equal, classes, _ = _classes(docs)
    first = equal.join(classes, "text_id", "left").select("identity", F.coalesce("class_id", "text_id").alias("class_id"))
    gone = rows.join(first, "identity").where("doc_id != class_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its class of similar texts."""
    return similar_texts(read_table(spark, folder, "documents"))
