"""Write web pages as WARC archives, and index all captures in one global order.

Every task writes its pages to archives of bounded size, each record a gzip
member of its own, and returns a run: the index entries of an archive, sorted
by URL key, time and page.  The runs are merged externally.  Splitters from a
sample of the entries cut the order into ranges, and each range merges its part
of all runs with a loser tree, which costs one comparison per level for every
entry.  A URL captured very often just spans several ranges, as the splitters
hold time and page too.

Pages with equal payloads are stored once, in the record of the largest
``page_id``; the others are revisit records that refer to it.  Records are read
back by the index, one seek each.

A repeated or lost task leaves archives that no entry names; they do no harm.

Defined results: a null page is an empty payload; a null URL sorts first;
repeated rows are written repeatedly; a null ``page_id`` sorts first and is
referred to only if no other page has the payload; an empty table gives an
empty index.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32decode, b32encode
from bisect import bisect_right
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import run_dir, table
from tessera.llm.common import drawn, stored

ENTRY = "url_key string, captured_at string, page_id long, url string, archive string, offset long, length long"
ORDER = ("url_key", "captured_at", "page_id")
#: Index entries in one range on average.
RANGE = 50_000
#: Entries from which splitters are taken, about.
SAMPLE = 50_000
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, without scheme, port, ``www`` and fragment, so that sites sort together."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL, such as an unclosed bracket
        return url or ""
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query if host else url or ""


def warc_record(page_id: int | None, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record as bytes; a revisit keeps the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        **({} if refers_to is None else {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([b"WARC/1.0\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields.items()), b"\r\n", block, b"\r\n\r\n"])


def parsed_record(raw: bytes) -> dict:
    """Page, type, full payload size and digest of a record; the digest of a stored payload is computed anew."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if rest[len(block) :] != b"\r\n\r\n":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or sha1(payload).digest() != b32decode(digest)):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def at_path(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the path in it; Spark writes local folders as ``file:/x`` and S3 as ``s3a://``."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", folder)))


def written(folder: str, archive_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write archives and return the sorted index entries of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = at_path(folder)
        schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in ENTRY.split(", ")])
        entries: list[tuple] = []
        archive = None

        def finished() -> pa.RecordBatch:
            archive.close()
            entries.sort(key=sorting)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*entries), schema.types)], schema=schema)
            entries.clear()
            return batch

        for batch in batches:
            for page_id, url, html, refers_to, captured_at in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to", "captured_at"))):
                date = captured_at.as_py()
                if archive is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = files.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(1, wbits=31)
                record = warc_record(page_id.as_py(), url.as_py(), date, (html.as_py() or "").encode(), refers_to.as_py())
                member = packer.compress(record) + packer.flush()
                archive.write(member)
                entries.append((url_key(url.as_py()), date, page_id.as_py(), url.as_py(), name, offset, len(member)))
                offset += len(member)
                if offset >= archive_bytes:
                    yield finished()
                    archive = None
        if archive is not None:
            yield finished()

    return run


def sorting(entry: tuple) -> tuple:
    """The sort key of an index entry; nulls come first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def loser_tree_merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of entries.

    Each inner node of the tree keeps the run that lost there.  After an entry
    is taken, only the path from its run to the root is played again.
    """
    heads = [iter(r) for r in runs]
    end = (1,)
    take = lambda i: (0, sorting(x), i, x) if (x := next(heads[i], None)) is not None else end
    k = len(runs)
    losers: list[tuple] = [None] * k
    for i in range(k):
        winner, node = (take(i), i), (i + k) // 2
        while node and losers[node]:
            if losers[node][0] < winner[0]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while k and losers[0][0] != end:
        entry, i = losers[0]
        yield entry[3]
        winner, node = (take(i), i), (i + k) // 2
        while node:
            if losers[node][0] < winner[0]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def with_range(bounds: list[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the number of bounds that are not after an entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ORDER))
            yield batch.append_column("range", pa.array([bisect_right(bounds, sorting(k)) for k in keys], pa.int64()))

    return run


def merged_range(rows: pa.Table) -> pa.Table:
    """Merge one range's parts of all runs and number the entries."""
    runs: dict[str, list[tuple]] = {}
    names = [c.split()[0] for c in ENTRY.split(", ")]
    ordered = rows.sort_by([("archive", "ascending"), ("place", "ascending")])
    for entry in zip(*(ordered.column(c).to_pylist() for c in names)):
        runs.setdefault(entry[4], []).append(entry)
    merged = list(loser_tree_merge(list(runs.values())))
    columns = [pa.array(c, rows.schema.field(n).type) for c, n in zip(zip(*merged), names)]
    return pa.table([*columns, rows.column("range"), pa.array(np.arange(len(merged)))], names=[*names, "range", "position"])


def merge_runs(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """All entries in one order: by ``range`` and, inside it, by ``position``.

    ``runs`` holds the entries of every archive with their ``place`` in its run.
    """
    n = runs.count()
    some = runs.where(drawn(F.xxhash64("archive", "offset"), SAMPLE / max(1, n))).select(*ORDER)
    some = sorted((tuple(r) for r in some.collect()), key=sorting)
    ranges = max(1, min(n // RANGE, len(some)))
    bounds = [sorting(some[i * len(some) // ranges]) for i in range(1, ranges)]
    ranged = runs.mapInArrow(with_range(bounds), f"{ENTRY}, place long, range long")
    return ranged.groupBy("range").applyInArrow(merged_range, f"{ENTRY}, range long, position long")


def records_at(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Read the records that index entries name; entries come sorted by archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = at_path(folder)
        name, archive = None, None
        for batch in batches:
            found = []
            for entry in batch.select(["archive", "offset", "length"]).to_pylist():
                if entry["archive"] != name:
                    name = entry["archive"]
                    archive = files.open_input_file(f"{root}/{name}")
                archive.seek(entry["offset"])
                found.append(parsed_record(zlib.decompress(archive.read(entry["length"]), wbits=31)))
            read = pa.RecordBatch.from_pylist(found, schema=READ)
            yield pa.RecordBatch.from_arrays([*read.columns, *(batch.column(c) for c in ("url_key", "captured_at", "range", "position"))], names=[*READ.names, "url_key", "captured_at", "range", "position"])

    return run


READ = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, *, date: str | None = None, time: str | None = None, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write ``pages`` as archives into ``folder`` and return the merged index of all captures.

    ``time`` names a timestamp column that says when each page was captured, so
    that the captures of a URL form a history; where it is null or not given,
    all count as captured at ``date``, by default now.
    """
    date = F.lit(date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    utc = F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time else date
    digest = F.sha1(F.coalesce("html", F.lit("")))
    known = pages.select("page_id", digest.alias("digest"))
    first = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    again = known.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    again = again.withColumnsRenamed({"page_id": "id", "digest": "payload"})
    same = pages["page_id"].eqNullSafe(again["id"]) & (digest == again["payload"])
    typed = pages.join(again, same, "left").select(pages["page_id"], "url", "html", "refers_to", F.coalesce(utc, date).alias("captured_at"))
    at_path(folder)[0].create_dir(at_path(folder)[1])
    entries = typed.mapInArrow(written(folder, archive_bytes), ENTRY)
    # sorted entries of one archive are a run; their place in it is their rank by the same order
    runs = stored(spark, entries.withColumn("place", F.monotonically_increasing_id()), "archive-runs")
    return stored(spark, merge_runs(spark, runs), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record that the index names, read from the archives in ``folder``."""
    by_archive = index.repartition("archive").sortWithinPartitions("archive", "offset")
    shape = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url_key string, captured_at string, range long, position long"
    return by_archive.mapInArrow(records_at(folder), shape)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` and read the archives back."""
    folder = run_dir(spark, "web-archive")
    return read_archives(archive_pages(spark, table(spark, root, "pages"), folder), folder)
