"""Keep web pages in WARC files and index them by address and time.

Every page becomes one record.  Of pages with the same payload the one with the
smallest id is stored as a response; the others become revisit records that
refer to it and hold no payload.  Each record is compressed on its own, so that it
can be fetched by its offset and length alone.  Reading the files back gives one run of
captures per file, sorted by URL key and time.  The runs are merged with a tree of
losers within ranges of the key, so the captures come out in global order and no
task sees more than its range.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..shipping import ship_package
from .common import cut, read_table

FILE_BYTES = 64 << 20  # before compression
MEMBER_BYTES = (16 << 20) - 1
REVISIT_FROM_BYTES = 0
_END = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = (
    "url_key string, timestamp string, page_id long, url string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, file string, offset long, length long"
)
_KEYS = ["url_key", "timestamp", "page_id"]


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member, without its last byte.

    A member ends with the length of its content in four bytes, the lowest
    first.  Below 16 MB the last one is zero, and the text writer adds it as the
    end of the row.  Longer records take several members.
    """
    for batch in batches:
        records = []
        for value in batch.column(0):
            text = value.as_buffer()
            members = []
            for at in range(0, len(text), MEMBER_BYTES):
                gzip = zlib.compressobj(4, wbits=31)
                members += [gzip.compress(text[at : at + MEMBER_BYTES]), gzip.flush()]
            records.append(b"".join(members)[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def write_archive(pages: DataFrame, path: str, captured_at: Column, revisit_from: int = REVISIT_FROM_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files of about FILE_BYTES.

    Null html is an empty payload.  Payloads below ``revisit_from`` bytes are
    always stored.  A repeated row gives a repeated record.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    bytes_, count = pages.agg(F.sum(F.octet_length("html")), F.count(F.lit(1))).first()
    per_file = max(1, FILE_BYTES * count // max(bytes_ or 0, 1))
    size = F.octet_length("html")
    again = (size >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("first"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        size.cast("string"),
        F.lit(2 * _END),
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("first")), F.lit(f"{_END}WARC-Profile: {_SAME_PAYLOAD}"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    records = rows.join(firsts, "digest").withColumn("block", block)
    text = F.concat(F.concat_ws(_END, *lines), F.lit(2 * _END), F.col("block"), F.lit(2 * _END))
    (
        records.select(text.cast("binary").alias("value"))
        .mapInArrow(_compress, "value binary")
        .select(F.col("value").cast("string"))  # the same bytes, for the text writer
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", per_file)
        .text(path)
    )


def url_key(url: str) -> str:
    """A sort key with the host's parts reversed: ``org,example)/path?query``."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return (",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{query}" if query else "")).lower()


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _members(content: bytes) -> Iterator[tuple[bytes, int]]:
    """The content of each gzip member of a file, and where the member ends."""
    view, at = memoryview(content), 0
    while at < len(view):
        gzip, parts = zlib.decompressobj(wbits=31), []
        while not gzip.eof:
            if at >= len(view):
                raise ValueError("the archive file is cut short")
            parts.append(gzip.decompress(view[at : at + (1 << 14)]))
            at += min(1 << 14, len(view) - at)
        at -= len(gzip.unused_data)
        yield b"".join(parts), at


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, block, offset and length of each record of a compressed WARC file."""
    record, start = b"", 0
    for part, end in _members(content):
        record += part
        head = record.index(b"\r\n\r\n")
        headers = dict(f.split(": ", 1) for f in record[:head].decode().split(_END)[1:])
        size = int(headers["Content-Length"])
        if len(record) == head + 4 + size + 4:  # else the record goes on in the next member
            yield headers, record[head + 4 : head + 4 + size], start, end - start
            record, start = b"", end


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted run of captures of each file."""
    names = [c.strip().split()[0] for c in _CAPTURE.split(",")]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            run = []
            for headers, block, offset, length in read_records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                again = headers["WARC-Type"] == "revisit"
                url = headers["WARC-Target-URI"]
                run.append(
                    {
                        "url_key": url_key(url),
                        "timestamp": headers["WARC-Date"],
                        "page_id": _page_id(headers["WARC-Record-ID"]),
                        "url": url,
                        "record_type": headers["WARC-Type"],
                        "refers_to": _page_id(headers.get("WARC-Refers-To")),
                        "payload_bytes": int(http.rpartition(b": ")[2]) if again else len(payload),
                        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if again
                        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                        "file": path,
                        "offset": offset,
                        "length": length,
                    }
                )
            run.sort(key=_order)
            kinds = {"page_id", "refers_to", "payload_bytes", "offset", "length"}
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in run], pa.int64() if n in kinds else pa.string()) for n in names], names
            )


def _order(row: dict) -> tuple:
    return row["url_key"], row["timestamp"], -1 if row["page_id"] is None else row["page_id"]


def merge_runs(runs: list[list], key=_order) -> Iterator:
    """Merge sorted runs with a tree of losers: each inner node keeps the run that
    lost there, so the next row costs one comparison per level."""
    k = len(runs)
    places = [0] * k
    heads: list[tuple] = [(False, key(run[0])) if run else (True,) for run in runs]  # a run that is over loses
    losers: list[int] = [-1] * k

    def replay(run: int) -> int:
        node = (run + k) // 2
        while node:
            other = losers[node]
            if other < 0:  # the first to come waits for its opponent
                losers[node] = run
                return -1
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, replay(run))
    while k and not heads[winner][0]:
        run = runs[winner]
        yield run[places[winner]]
        places[winner] += 1
        heads[winner] = (False, key(run[places[winner]])) if places[winner] < len(run) else (True,)
        winner = replay(winner)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[dict]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for row in batch.to_pylist():
            runs.setdefault(row["file"], []).append(row)
    if schema:
        for run in runs.values():
            run.sort(key=_order)  # fetched blocks of a run may come in any order
        yield pa.RecordBatch.from_pylist(list(merge_runs(list(runs.values()))), schema)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the WARC files in a folder, in global order of URL key,
    time and page id."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    runs = cut(files.mapInArrow(_captures, _CAPTURE))
    return runs.repartitionByRange(*_KEYS).mapInArrow(_merge_range, _CAPTURE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages``, read the archive back and list it."""
    path = run_folder(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), path, F.current_timestamp())
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_index(spark, path).select(*first, "url_key", "timestamp", "url", "file", "offset", "length")
