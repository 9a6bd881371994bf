"""Find benchmark passages in training documents by winnowing.

A *span* is ``SPAN`` consecutive words of a benchmark item, or the whole item
where it is shorter.  Every text is reduced to fingerprints: the hashes of its
runs of eight words, of which each window keeps the smallest.  The window is
chosen so that two texts sharing a span always keep a common fingerprint.
Documents and items are joined on fingerprints, and each hit is extended to the
spans around it, whose words are compared, so chance hits drop out.

Words are what remains between ASCII characters other than letters and digits,
with A-Z in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table, row_mark

SPAN = 10
BROADCAST_BYTES = 8 << 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text as they are written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _run_length(span: int) -> int:
    """Words per hashed run: the largest power of two, up to 8, that fits a span."""
    return max(n for n in (1, 2, 4, 8) if n <= span)


def _joined_runs(apart: int) -> Column:
    """Each hash mixed with the one ``apart`` places on."""
    return F.transform("runs", lambda x, i: x.bitwiseXOR(F.shiftleft(F.get("runs", i + apart), apart)))


def _marked(texts: DataFrame, key: str, span: int) -> DataFrame:
    """The fingerprints of texts of at least ``span`` words: key, words, mark
    (32 bits of the run's hash) and place (of its first word).

    Hashes ignore all case, so no two words that count as equal differ in them.
    """
    length = _run_length(span)
    runs = texts.where(F.size("words") >= span).select(
        key, "words", F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("runs")
    )
    half = 1
    while 2 * half < length:  # two neighbouring runs make one of twice the length
        runs = runs.withColumn("runs", _joined_runs(half))
        half *= 2
    windows = runs.select(key, "words", "runs", F.explode(F.sequence(F.lit(0), F.size("words") - span)).alias("at"))

    def placed_run(i: int) -> Column:
        """Hash of the run i words after the window's start, over its place."""
        place = F.col("at") + i
        run = F.get("runs", place)
        if length > 1:
            run = run.bitwiseXOR(F.shiftleft(F.get("runs", place + half), half))
        return run.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(place.cast("long"))

    def smallest(first: int) -> Column:
        """The smallest run of a window; places outside the text never win."""
        return F.least(*[placed_run(i) for i in range(first, first + span - length + 1)], F.lit((1 << 63) - 1))

    kept = windows.where((F.col("at") == 0) | (smallest(0) != smallest(-1))).select(key, "words", smallest(0).alias("kept"))
    place = F.col("kept").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    return kept.select(key, "words", F.shiftright("kept", 32).alias("mark"), place.alias("place"))


def _span_at(words: Column, first: Column, span: int) -> Column:
    """The span that starts at a place, A-Z in lower case; null where none does."""
    joined = F.array_join(F.slice(words, F.greatest(first, F.lit(0)) + 1, span), " ")
    return F.when((first >= 0) & (first + span <= F.size(words)), F.translate(joined, _UPPER, _LOWER))


def _shared_spans(docs: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """The spans that documents share with items (all of at least ``span``
    words): doc_id, item_id, first, end (word places, end not included)."""
    reach = span - _run_length(span)  # how far before a run a span over it can start
    spans = F.array(*[_span_at(F.col("words"), F.col("place") - s, span) for s in range(reach + 1)])
    tests = cut(_marked(items, "item_id", span).select("item_id", "mark", spans.alias("spans")).distinct())
    size = tests.agg(F.sum(F.octet_length(F.array_join("spans", " ")) + 100)).first()[0] or 0
    marked = _marked(docs, "doc_id", span).withColumn("at", F.col("place"))
    if size <= BROADCAST_BYTES:
        hits = marked.join(F.broadcast(tests), "mark")
    else:
        # Only the words that a span over the run can hold go through the exchange.
        start = F.greatest(F.col("place") - reach, F.lit(0))
        near = F.slice("words", start + 1, F.col("place") - start + span)
        hits = marked.select("doc_id", "mark", "place", near.alias("words"), (F.col("place") - start).alias("at")).join(tests, "mark")
    shared = [
        F.when(_span_at(F.col("words"), F.col("at") - s, span) == F.get("spans", F.lit(s)), F.col("place") - s)
        for s in range(reach + 1)
    ]
    return (
        hits.select("doc_id", "item_id", F.explode(F.array(*shared)).alias("first"))
        .where("first is not null")
        .distinct()
        .withColumn("end", F.col("first") + span)
    )


def find_passages(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Where documents repeat benchmark items: doc_id, item_id, first, end.

    Stretches of one document may overlap.  Items without words match nothing,
    and empty tables give no rows.  Rows without an id are compared too.
    """
    worded = cut(
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("span", F.least(F.size("words"), F.lit(span)))
    )
    split = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    found = None
    lengths = [r[0] for r in worded.select("span").distinct().collect()]  # at most ``span`` values
    for length in sorted(lengths) or [span]:
        part = _shared_spans(split, worded.where(F.col("span") == length), length)
        found = part if found is None else found.unionByName(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside benchmark
    spans), n_items, items_sha256 (of the items' ids, sorted as text and joined by
    commas) and contaminated."""
    found = cut(find_passages(docs, items, span))
    before = "over (partition by doc_id order by first, end rows between unbounded preceding and 1 preceding)"
    covered = (
        found.select("doc_id", "first", "end")
        .distinct()
        .withColumn("past", F.expr(f"coalesce(max(end) {before}, 0)"))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(F.col("end") - F.greatest("first", "past"), F.lit(0))).alias("n_hit"))
    )
    named = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    hit = covered.join(named, covered.doc_id.eqNullSafe(named.doc_id)).select(
        covered.doc_id.alias("hit_id"), "n_hit", "items"
    )
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hit, counted.doc_id.eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """The documents that hold no benchmark span, all columns unchanged.  Rows that
    share an id, or have none, are judged each by its own text."""
    rows = docs.select(row_mark(docs).alias("doc_id"), "text")
    hit = find_passages(rows, items, span).select(F.col("doc_id").alias("hit_mark")).distinct()
    return docs.join(hit, row_mark(docs) == hit["hit_mark"], "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` against every item of ``benchmark``."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
