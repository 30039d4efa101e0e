"""WARC archives of web pages with a two-level index of their captures.

Pages are written as compressed WARC records, a repeated payload only once. The
index lists the captures in the order of their URL key, the host read from
right to left, in compressed blocks. A sparse directory beside each index file
has the first key of every block. To find a page, a binary search of the
directory picks the blocks, a range read fetches each, a second search finds
the captures in it, and another range read gets the record from its archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from revscope.llm.storage import file_system, stored, table
from revscope.session import scratch_path

BLOCK_CAPTURES = 1000
# Records this near in an archive are fetched by one task, in order.
REGION_BYTES = 32 << 20
# Pages of one batch in memory.
BATCH_PAGES = 200

CAPTURE = "url_key string, record_id string, archive string, offset long, length long"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``.

    Pages of a host and its subdomains sort next to each other. The fragment is
    left out. Null and addresses without ``://`` keep their text.
    """
    url = F.regexp_replace(F.coalesce(url, F.lit("")), "(?s)#.*$", "")
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?]*", "")
    return F.when(url.contains("://"), F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(url)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, url: str, digest: str, refers_to: str | None, payload: bytes) -> bytes:
    """A compressed record; a revisit has no payload but names the record that has."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = head + (payload if refers_to is None else b"")
    # Line breaks and the like in an address would end the header line.
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of rows with the same payload (the html in UTF-8, null as empty) the one
    with the least page id, null first, gets it as a response; the others are
    revisits of that record, repeated page ids included. Record ids are the page
    id, the payload's digest and a number that tells repeated rows apart.
    Returns the captures: ``url_key``, ``record_id``, ``archive``, ``offset``,
    ``length``.
    """
    keyed = pages.select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id"), "page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha")
    )
    narrow = keyed.select("id", "page_id", "sha")
    payloads = narrow.groupBy("sha").agg(F.min(F.struct("page_id", "id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = stored(narrow.distinct().join(payloads, "sha").select("id", "sha", F.col("first.id").alias("first_id")), "repeated_payloads")
    # The join deals pages by id and payload, which numbers repeated rows as well.
    copy = F.row_number().over(Window.partitionBy("id", "sha").orderBy("url"))
    joined = keyed.join(again, ["id", "sha"], "left").withColumn("copy", copy)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                spans = []
                for row in batch.select(["id", "sha", "first_id", "copy", "url", "html"]).to_pylist():
                    payload = (row["html"] or "").encode()
                    refers_to = None
                    if row["first_id"] is not None and (row["first_id"] != row["id"] or row["copy"] > 1):
                        refers_to = f"{row['first_id']}.{row['sha']}.1"
                    kind = "response" if refers_to is None else "revisit"
                    record = _record(kind, f"{row['id']}.{row['sha']}.{row['copy']}", row["url"] or "", _digest(payload), refers_to, payload)
                    out.write(record)
                    spans.append((f"{row['id']}.{row['sha']}.{row['copy']}", at, len(record)))
                    at += len(record)
                ids, offsets, lengths = zip(*spans, strict=True) if spans else ((), (), ())
                columns = [batch["url_key"], pa.array(ids, pa.string()), pa.array([f"{folder}/{name}"] * len(ids), pa.string())]
                columns += [pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["url_key", "record_id", "archive", "offset", "length"])

    chosen = joined.select("id", "sha", "first_id", "copy", "url", "html", url_key(F.col("url")).alias("url_key"))
    return stored(chosen.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index; returns its files: ``index``, ``first_key``, ``last_key``.

    Each file holds a range of keys in blocks of BLOCK_CAPTURES, each compressed
    by itself, and ``<file>.directory`` their first keys, offsets and lengths.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name, directory, at, waiting = f"{uuid.uuid4().hex}.index", [], 0, []

        def blocks(last: bool) -> Iterator[list]:
            while len(waiting) >= BLOCK_CAPTURES or (last and waiting):
                yield waiting[:BLOCK_CAPTURES]
                del waiting[:BLOCK_CAPTURES]

        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                waiting += zip(*(batch[c].to_pylist() for c in ("url_key", "record_id", "archive", "offset", "length")), strict=True)
                for block in blocks(last=False):
                    at += _write_block(out, block, directory, at)
            for block in blocks(last=True):
                at += _write_block(out, block, directory, at)
        if directory:
            with files.open_output_stream(f"{root}/{name}.directory") as out:
                out.write(json.dumps(directory).encode())
            columns = [pa.array([f"{folder}/{name}"]), pa.array([directory[0][0]]), pa.array([directory[-1][3]])]
            yield pa.RecordBatch.from_arrays(columns, names=["index", "first_key", "last_key"])

    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = captures.repartitionByRange(n, "url_key", "record_id").sortWithinPartitions("url_key", "record_id")
    return stored(ranged.mapInArrow(write, "index string, first_key string, last_key string"), "index_files")


def _write_block(out, block: list, directory: list, at: int) -> int:
    data = gzip.compress(json.dumps(block).encode(), 6, mtime=0)
    out.write(data)
    directory.append((block[0][0], at, len(data), block[-1][0]))
    return len(data)


def find_captures(index_files: DataFrame, keys: DataFrame) -> DataFrame:
    """All captures of the URL keys in ``keys`` (a column ``url_key``)."""
    # One row for each index file, of which there are as many as partitions.
    files_known = sorted(tuple(r) for r in index_files.select("first_key", "last_key", "index").collect())
    firsts = [f[0] for f in files_known]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories: dict[str, tuple[list, list]] = {}
        for batch in batches:
            found = []
            for key in batch["url_key"].to_pylist():
                at = max(0, bisect_left(firsts, key) - 1)
                while at < len(files_known) and firsts[at] <= key:
                    index = files_known[at][2]
                    if index not in directories:
                        directories.clear()  # keys come in order: the last one is enough
                        files, plain = file_system(index)
                        with files.open_input_stream(f"{plain}.directory") as file:
                            directory = json.loads(file.read())
                        directories[index] = directory, [d[0] for d in directory]
                    directory, starts = directories[index]
                    i = max(0, bisect_left(starts, key) - 1)
                    while i < len(directory) and starts[i] <= key:
                        if key <= directory[i][3]:
                            found.append((key, index, directory[i][1], directory[i][2]))
                        i += 1
                    at += 1
            if found:
                kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["url_key", "index", "offset", "length"])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block, starts = None, [], []
        for batch in batches:
            for key, index, offset, length in zip(*(batch[c].to_pylist() for c in ("url_key", "index", "offset", "length")), strict=True):
                if last != (index, offset):
                    files, plain = file_system(index)
                    with files.open_input_file(plain) as file:
                        block = json.loads(gzip.decompress(file.read_at(length, offset)))
                    last, starts = (index, offset), [c[0] for c in block]
                found = block[bisect_left(starts, key) : bisect_right(starts, key)]
                if found:
                    kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)],
                        names=["url_key", "record_id", "archive", "offset", "length"],
                    )

    n = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = keys.select("url_key").distinct().repartitionByRange(n, "url_key").sortWithinPartitions("url_key")
    located = wanted.mapInArrow(blocks, "url_key string, index string, offset long, length long")
    return located.repartition(n, "index", "offset").sortWithinPartitions("index", "offset").mapInArrow(captures, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """Fetch the records of ``captures`` from their archives.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload_digest`` and
    ``payload`` (null for a revisit).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_PAGES):
                part = batch.slice(at, BATCH_PAGES)
                rows = []
                for archive, offset, length in zip(*(part[c].to_pylist() for c in ("archive", "offset", "length")), strict=True):
                    if archive != opened:
                        if file is not None:
                            file.close()
                        files, plain = file_system(archive)
                        opened, file = archive, files.open_input_file(plain)
                    rows.append(_parse(gzip.decompress(file.read_at(length, offset))))
                kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["record_id", "record_type", "refers_to", "payload_digest", "payload"])
        if file is not None:
            file.close()

    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    region = F.floor(F.col("offset") / REGION_BYTES)
    near = captures.repartition(n, "archive", region).sortWithinPartitions("archive", "offset")
    return near.mapInArrow(read, "record_id string, record_type string, refers_to string, payload_digest string, payload binary")


def _parse(record: bytes) -> tuple[str, str, str | None, str, bytes | None]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None
    kind, refers_to = fields["WARC-Type"], name("WARC-Refers-To")
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if kind == "response" else None
    return name("WARC-Record-ID"), kind, refers_to, fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then look up and read back each of them.

    Size and digest are those of the full payload, for a revisit of the one that
    it refers to. ``refers_to`` is the page id of that record.
    """
    pages = table(spark, tables_dir, "pages")
    folder = scratch_path(spark, "archives")
    index_files = write_index(write_archives(pages, folder), folder)
    records = read_records(find_captures(index_files, pages.select(url_key(F.col("url")).alias("url_key"))))
    digest = F.pandas_udf(lambda payloads: payloads.map(_digest), T.StringType())
    page_id = lambda name: F.substring_index(name, ".", 1).try_cast(pages.schema["page_id"].dataType)
    read = records.select(
        "record_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(digest(F.coalesce("payload", F.lit(b"")))).alias("payload_digest"),
    )
    read = stored(read, "records_read")
    full = read.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    return read.join(full, "refers_to", "left").select(
        page_id(F.col("record_id")).alias("page_id"),
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page_id(F.col("refers_to")).alias("refers_to"),
    )
