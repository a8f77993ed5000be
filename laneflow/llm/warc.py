"""Web archives: write pages as WARC records, read them back and merge their indexes.

Pages are written in the order in which they come, each task one archive file
whose captures are sorted by URL key and time.  Of pages with equal payloads of
at least ``REVISIT_BYTES`` bytes, the one with the largest id is stored in full
(a ``response``) and the others only refer to it (``revisit``).

Reading an archive gives its captures in order: a sorted run.  Runs are dealt
out by ranges of URL key and time, and every range merges its runs with a loser
tree, which yields the capture history of each URL in one global order.

A null page has an empty payload and a null URL an empty one.  Blanks and
control characters in a URL are written as percent codes.  Repeated rows are
written and read back as rows of their own.  Files are bounded by
``ARCHIVE_BYTES`` of pages, so one task can hold a file.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.words import whole_text
from laneflow.sources.storage import fresh_path

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
CAPTURES_PER_RANGE = 500_000
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
CAPTURE = ("page_id long, url string, url_key string, captured string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, intact boolean")


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host from the top domain down, then the path; no scheme or fragment."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    parts = F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.", ""), r"\."))
    return F.concat(F.array_join(parts, ","), F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare)))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add each page's ``digest``, ``bytes`` and ``refers_to``, null where it is stored in full."""
    html = whole_text("html")
    pages = pages.withColumn("digest", F.sha1(html)).withColumn("bytes", F.octet_length(html))
    stored_page = (pages.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
                   .drop("copies"))
    joined = pages.join(stored_page, "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to")))


def _record() -> Column:
    """The text of a record but for the line breaks that end it."""
    html = whole_text("html")
    http = F.concat(F.lit(HTTP_HEAD), F.col("bytes").cast("string"), F.lit(RECORD_END))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    link = F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">\r\n"),
                    F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Date: "), F.col("captured"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"), F.when(revisit, link).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(RECORD_END), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id, url, html, captured`` (a timestamp) as gzipped WARC files to a new folder."""
    safe_url = whole_text("url")
    for code in (*range(0x21), 0x7F):
        safe_url = F.replace(safe_url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    pages = with_revisits(pages.select(
        "page_id", safe_url.alias("url"), "html",
        F.date_format(F.coalesce("captured", F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        .alias("captured")))
    total = pages.agg(F.sum("bytes")).first()[0] or 0
    files = int(total // ARCHIVE_BYTES) + 1
    (pages.repartition(files, F.xxhash64("page_id", "url", "captured"))
     .sortWithinPartitions(url_key(F.col("url")), "captured", "page_id")
     .select(_record().alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, gzipped as a whole or by record."""
    data = archive
    if archive[:2] == b"\x1f\x8b":
        members = []
        while archive:
            member = zlib.decompressobj(31)
            members.append(member.decompress(archive))
            archive = member.unused_data
        data = b"".join(members)
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines if line)
        end = body + int(headers["Content-Length"])
        yield headers, data[body:end]
        at = end + 4


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = headers["WARC-Record-ID"][len("<urn:page:"):-1]
    other = headers.get("WARC-Refers-To", "<urn:page:>")[len("<urn:page:"):-1]
    revisit = headers["WARC-Type"] == "revisit"
    intact = revisit or len(payload) == size and hashlib.sha1(payload).hexdigest() == digest
    return (int(page) if page else None, headers["WARC-Target-URI"], headers["WARC-Date"], headers["WARC-Type"],
            int(other) if other else None, size, digest, intact)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture, in the order of its file; ``intact`` says if the payload fits its digest."""
    schema = ("page_id long, url string, captured string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, intact boolean")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = [_capture(*record) for record in records(archive.as_py())]
                columns = list(zip(*rows)) or [()] * 8
                types = [pa.int64(), *[pa.string()] * 3, pa.int64(), pa.int64(), pa.string(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=[part.split()[0] for part in schema.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, schema)


def merge_runs(runs: list[list], key: Callable) -> Iterator:
    """Merge sorted runs with a loser tree; equal keys keep the order of the runs.

    Inner node ``i`` holds the run that lost there, node 0 the overall winner.
    Each step replays only the winner's path to the root.
    """
    k = len(runs)
    heads = [iter(run) for run in runs]
    values = [next(head, None) for head in heads]
    keys = [(value is None, value is not None and key(value), run) for run, value in enumerate(values)]
    tree = [-1] * max(k, 1)
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node and tree[node] >= 0:
            if keys[tree[node]] < keys[winner]:
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[node] = winner
    while k and not keys[tree[0]][0]:
        winner = tree[0]
        yield values[winner]
        value = values[winner] = next(heads[winner], None)
        keys[winner] = (value is None, value is not None and key(value), winner)
        node = (winner + k) // 2
        while node:
            if keys[tree[node]] < keys[winner]:
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[0] = winner


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a range; a run ends where the order of keys breaks."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None:
        return
    keys = list(zip(*(table.column(name).to_pylist() for name in ("url_key", "captured", "order"))))
    breaks = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    order = merge_runs([range(a, b) for a, b in zip(breaks, breaks[1:])], keys.__getitem__)
    yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures, globally ordered by URL key, time and page; partitions hold successive ranges."""
    keyed = captures.select("*", url_key(F.col("url")).alias("url_key"),
                            F.coalesce("page_id", F.lit(-1 << 63)).alias("order"))
    ranges = captures.count() // CAPTURES_PER_RANGE + 1
    ranged = keyed.repartitionByRange(ranges, "url_key", "captured", "order")
    return ranged.mapInArrow(_merged, ranged.schema).drop("order")


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return their merged index."""
    folder = fresh_path(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return capture_histories(read_archives(pages.sparkSession, folder))
