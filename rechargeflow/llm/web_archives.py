"""Web archives (WARC) that can be read record by record.

A crawler's archive is often one long gzip stream: to reach its last record, all others
must be inflated. :func:`normalise_archives` inflates each such file once, writes every
record as a gzip member of its own, and puts an index of the members' offsets beside the
file. Any record can then be read alone, and an archive by many tasks.

Pages are written as such streams first, straight from their partitions. Which payloads
occur more than once is known from their digests afterwards, so copies become short
revisit records while the streams are rewritten, and no page text is ever shuffled.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import read_table, stored
from rechargeflow.session import work_dir

# Payload bytes after which a new archive is begun.
ARCHIVE_BYTES = 1_000_000_000
# Payloads that more than one in so many records have are joined by a broadcast; there are fewer than this number.
COMMON_SHARE = 10_000
_RECORD_ID = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEMBER_LEVEL, _STREAM_LEVEL = 6, 1


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlsplit(path).path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """A file that gets its name only when it is whole, so a repeated task replaces it and a lost one leaves none."""
    files, place = storage(path)
    draft = f"{place}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(draft) as sink:
        yield sink
    files.move(draft, place)


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record."""
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": str(len(block))}).items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def response_record(page_id: str, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """A page as the response to a request for its address."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{_RECORD_ID}{quote(page_id)}>", "WARC-Date": date}
    if url is not None:
        # White space and control characters would end the header early.
        headers["WARC-Target-URI"] = re.sub(r"[\s\x00-\x1f\x7f]", lambda c: quote(c[0]), url)
    return record_bytes(headers | {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"},
                        answer + payload)


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The headers and the block of the next record, or None at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the archive ends inside a record's headers")
        name, _, value = line.decode().partition(":")
        headers[name.strip()] = value.strip()
    size = int(headers.pop("Content-Length"))
    block = stream.read(size)
    if len(block) < size:
        raise EOFError("the archive ends inside a record")
    return headers, block


def as_revisit(headers: dict[str, str], block: bytes, refers_to: str) -> tuple[dict[str, str], bytes]:
    """The record as a visit that found the payload of another record: the HTTP headers stay, the payload goes."""
    changed = {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{_RECORD_ID}{quote(refers_to)}>"}
    return headers | changed, block[: block.index(b"\r\n\r\n") + 4]


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes every page as a response record into archives that are one gzip stream each.

    Returns (archive, position, page_id, digest), one row a page: the file and the record's number in it.
    A null page is an empty payload. Repeated rows are written each, and an empty table gives no archives.
    Other columns are left out, whatever their names.
    """
    files, place = storage(folder)
    files.create_dir(place, recursive=True)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            path, written, size = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", [], 0
            with new_file(path) as sink, gzip.GzipFile("", "wb", _STREAM_LEVEL, sink, mtime=0) as out:
                while row is not None and size < archive_bytes:
                    payload = (row.html or "").encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    size += out.write(response_record(row.name or "", row.url, payload, digest, date))
                    written.append((path, len(written), row.name, digest))
                    row = next(rows, None)
            yield pd.DataFrame(written, columns=["archive", "position", "page_id", "digest"])

    columns = pages.select(F.col(page_id).cast("string").alias("name"), F.col(url).alias("url"), F.col(html).alias("html"))
    written = stored(columns.mapInPandas(write, "archive string, position long, page_id string, digest string"), "archived-pages")
    return written.withColumn("page_id", F.col("page_id").cast(pages.schema[page_id].dataType))


def repeated_payloads(written: DataFrame) -> DataFrame:
    """The records of :func:`write_archives` with the greatest page id that has the same payload, as ``refers_to``.

    It is null for the record of that page itself, also if the page was written more than once.

    A payload that many pages share is joined by a broadcast, so that no task gets all of them.
    """
    groups = stored(written.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"), "repeated-payloads")
    common = F.broadcast(groups.where(F.col("copies") > written.count() / COMMON_SHARE))
    rest = written.join(common, "digest", "left_anti").join(groups, "digest", "left")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return written.join(common, "digest").unionByName(rest).select("archive", "position", other.alias("refers_to"))


def by_archive(rows: DataFrame) -> DataFrame:
    """The rows dealt over tasks by archive. The number of tasks is given, because rows this short would all be joined in one."""
    return rows.repartition(2 * max(1, rows.select("archive").distinct().count()), "archive")


def normalise_archives(records: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives so that every record is a gzip member of its own; returns and stores the index of the members.

    ``records`` has the columns archive, position and refers_to. One row an archive, with a null position, is
    enough to rewrite it. A record whose number has a refers_to becomes a revisit of that page's record; all others
    keep their headers and blocks. Each new file lies in ``folder`` under its old name, with the offset, the length
    and the id of each record in ``<name>.idx`` beside it. The result is (archive, offset, length).
    """
    files, place = storage(folder)
    files.create_dir(place, recursive=True)

    def rewrite(part: pd.DataFrame) -> pd.DataFrame:
        old = part["archive"].iloc[0]
        known = part.dropna()
        revisits = dict(zip(known["position"].astype(int), known["refers_to"]))
        path, index, at = f"{folder}/{old.rsplit('/', 1)[-1]}", [], 0
        source, name = storage(old)
        with source.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, new_file(path) as sink:
            while (record := read_record(stream)) is not None:
                if len(index) in revisits:
                    record = as_revisit(*record, revisits[len(index)])
                pack = zlib.compressobj(_MEMBER_LEVEL, zlib.DEFLATED, 31)
                member = pack.compress(record_bytes(*record)) + pack.flush()
                sink.write(member)
                index.append((path, at, len(member), record[0].get("WARC-Record-ID", "")))
                at += len(member)
        with new_file(f"{path}.idx") as sink:
            sink.write("".join(f"{offset} {length} {record_id}\n" for _, offset, length, record_id in index).encode())
        return pd.DataFrame([entry[:3] for entry in index], columns=["archive", "offset", "length"])

    named = records.select("archive", F.col("position").cast("long").alias("position"), F.col("refers_to").cast("string").alias("refers_to"))
    return stored(by_archive(named).groupBy("archive").applyInPandas(rewrite, "archive string, offset long, length long"), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The page records at the given places of normalised archives, each read alone.

    Columns: page_id, url, record_type, refers_to, payload_digest, payload_bytes (of the full payload, also for
    revisits) and html (null for revisits). Raises an error if a payload doesn't have the digest that its record names.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for archive, members in batch.groupby("archive", sort=False):
                files, name = storage(archive)
                with files.open_input_file(name) as source:
                    for offset, length in zip(members["offset"], members["length"]):
                        source.seek(offset)
                        found.append(page_record(gzip.decompress(source.read(length))))
            yield pd.DataFrame(found, columns=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "html"])

    return by_archive(index).sortWithinPartitions("archive", "offset").mapInPandas(
        read, "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, html string")


def page_record(record: bytes) -> tuple:
    """One record's row for :func:`read_archives`."""
    headers, block = read_record(BytesIO(record))
    answer, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", answer)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} was damaged")
    ids = [unquote(headers[name].removeprefix(f"<{_RECORD_ID}").removesuffix(">")) or None if name in headers else None
           for name in ("WARC-Record-ID", "WARC-Refers-To")]
    return (ids[0], headers.get("WARC-Target-URI"), headers["WARC-Type"], ids[1], digest, size, None if revisit else payload.decode())


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to archives, makes copies revisits and every record readable alone, and reads the archives back."""
    pages, folder = read_table(spark, tables, "pages"), work_dir(spark, "web-archives")
    written = write_archives(pages, f"{folder}/streams")
    records = read_archives(normalise_archives(repeated_payloads(written), f"{folder}/records"))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))
