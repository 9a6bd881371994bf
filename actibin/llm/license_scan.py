"""Recognise known licence texts by their canonical digest.

A text is brought to canonical form: lower case, punctuation and blanks as single
spaces, copyright lines left out, and spellings that mean the same made equal.
Two copies of a licence that differ only in these points have one digest,
so an ordinary join on digests finds them.  Whole documents are looked up, and
whole lines, which is where one-line licence notices stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table
from .license_texts import LICENSE_TEXTS, license_texts

# Different spellings of the same words, as (found, common form).
SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("organisation", "organization"),
    ("authoris", "authoriz"),
    ("favour", "favor"),
    ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"),
]
COPYRIGHT_LINE = r"^\W*(copyright\b.*(\d{4}|\(c\)|©|<|\[)|\(c\) |© |all rights reserved\W*$)"
MOST_BROADCAST = 100_000


def canonical_line(line: Column) -> Column:
    """One line in canonical form; empty for a copyright line."""
    lower = F.lower(line)
    plain = F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))
    for found, form in SPELLINGS:
        plain = F.replace(plain, F.lit(found), F.lit(form))
    return F.when(F.regexp_like(lower, F.lit(COPYRIGHT_LINE)), "").otherwise(plain)


def canonical_digests(text: Column) -> Column:
    """A struct of digests: ``whole`` of the text, ``lines`` of its distinct
    lines.  Null for a text (or line) of which nothing remains."""
    digest = lambda t: F.sha2(t, 256)
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), canonical_line), lambda x: x != "")
    return F.transform(
        F.array(lines),
        lambda kept: F.struct(
            F.when(F.size(kept) > 0, digest(F.array_join(kept, " "))).alias("whole"),
            F.array_distinct(F.transform(kept, digest)).alias("lines"),
        ),
    )[0]


def known_licenses(spark: SparkSession, further: DataFrame | None = None) -> DataFrame:
    """The built-in licence texts and notices, and ``further`` ones: license, text."""
    known = spark.createDataFrame(license_texts(), "license string, text string")
    return known if further is None else known.union(further.select("license", "text"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every document among ``known`` texts (license, text).

    Returns one row per input row: doc_id, text_license (sorted names of the
    licences that the entire text is), line_licenses (sorted names of those that
    an entire line is) and licensed.  Null and empty texts match nothing.
    """
    digests = known.select("license", canonical_digests(F.col("text"))["whole"].alias("digest"))
    digests = cut(digests.where("digest is not null and license is not null").distinct())
    if digests.count() <= MOST_BROADCAST:  # rows of a digest and a name
        digests = F.broadcast(digests)
    looked_up = docs.select("doc_id", canonical_digests(F.col("text")).alias("own")).select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("entire"), F.col("own.whole").alias("digest"))),
                F.transform("own.lines", lambda d: F.struct(F.lit(False).alias("entire"), d.alias("digest"))),
            )
        ).alias("part"),
    )
    names = lambda entire: F.array_sort(F.collect_set(F.when(F.col("entire") == entire, F.col("license"))))
    hits = (
        looked_up.select(F.col("doc_id").alias("hit_id"), "part.*")
        .join(digests, "digest")
        .groupBy("hit_id")
        .agg(names(True).alias("text_license"), names(False).alias("line_licenses"))
    )
    none = F.array().cast("array<string>")
    ids = docs.select("doc_id")
    return ids.join(hits, ids["doc_id"].eqNullSafe(hits["hit_id"]), "left").select(
        "doc_id",
        F.coalesce("text_license", none).alias("text_license"),
        F.coalesce("line_licenses", none).alias("line_licenses"),
        F.col("text_license").isNotNull().alias("licensed"),
    )


def document_licenses(spark: SparkSession, folder: str, further: DataFrame | None = None) -> DataFrame:
    """The licences that each row of ``documents`` is or names in a line, ``further``
    known texts (license, text) included."""
    return scan_licenses(read_table(spark, folder, "documents"), known_licenses(spark, further))
