"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

Pages are written as uncompressed WARC 1.1 files. A payload that was written before is not repeated:
its record is a revisit that names the response. The reader takes plain files and files of gzip
members. After a record or member that fails its checks, it searches for the next gzip member or
version line that holds a valid record, goes on there, and reports the bytes between as a gap. The
content of a member is searched in the same way, so that one bad record costs no other.

A null payload counts as empty. Pages without an id get records of their own and are never revisited.
Repeated rows are written each; the first of equal payloads is the one with the smallest id.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starload._shipping import ship_by_value
from starload.session import materialize

ship_by_value(__name__)

RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5_000
UNDATED = "1970-01-01T00:00:00Z"

RECORD_COLUMNS = ("record_type string, record_id string, target_uri string, refers_to string, "
                  "payload_digest string, payload_bytes long, payload binary")
SCHEMA = f"path string, start long, end long, problem string, {RECORD_COLUMNS}"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_CANDIDATE = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                payload_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row to new WARC files in the folder ``path``, which must not exist.

    Payloads of ``min_revisit_bytes`` or more that equal that of a smaller id become revisits.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("string").alias("name"), F.col(id_col).alias("id"),
                        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ")
                        .alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    size = F.octet_length("payload")
    # Stored, so that Spark knows its size: while it is small, the payloads need no shuffle.
    firsts = materialize(
        rows.where((size >= min_revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first"), "first-payloads")
    known = rows.join(firsts, "digest", "left")
    revisits = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("name", F.lit("")),
                                         F.lit(">"))),
        field("WARC-Date", F.lit(UNDATED)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Payload-Length", size.cast("string")),
        F.when(revisits, F.concat(
            field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"),
                                             F.lit(">"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/"
                                        "identical-payload-digest")))).otherwise(""),
        field("Content-Length", F.when(revisits, F.lit("0")).otherwise(size.cast("string"))),
        F.lit("\r\n"))
    body = F.when(revisits, F.lit("")).otherwise(F.col("payload").cast("string"))
    (known.select(F.concat(header, body).alias("record")).write
     .option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class Found(NamedTuple):
    """A record, or with ``problem`` a gap, and the bytes of the file that it takes."""
    start: int
    end: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


def parse_record(data: bytes, start: int, need_digest: bool = False) -> Found:
    """The record at ``start``; raises ``ValueError`` if it isn't whole and sound."""
    version = _VERSION.match(data, start)
    if not version:
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", version.end() - 2)
    if body < 0:
        raise ValueError("header does not end")
    headers = {}
    for line in data[version.end():body].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line without a colon")
        headers[name.decode("latin-1").strip().lower()] = value.decode(errors="replace").strip()
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no content length")
    end = body + 4 + int(length)
    payload = data[body + 4:end]
    if data[end:end + 4] != RECORD_END.encode():
        raise ValueError("record does not end where its length says")
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if (headers.get("warc-type") != "revisit" and kind == "sha256"
            and hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("payload does not match its digest")
    if need_digest and kind != "sha256":
        raise ValueError("no digest to check the payload in a damaged member")
    return Found(start, end + 4, None, headers, payload)


def unpack(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``start``, its end, and what is wrong with it, if anything.

    A damaged member gives the content before the damage, and the end of the bytes that were read.
    """
    unzip, parts, end, step = zlib.decompressobj(wbits=31), [], start, 65_536
    while not unzip.eof:
        if end >= len(data):
            return b"".join(parts), end, "gzip member is cut off"
        before = unzip.copy()
        try:
            parts.append(unzip.decompress(data[end:end + step]))
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), end, f"gzip member: {error}"
            unzip, step = before, 1  # again byte by byte, up to the damage
            continue
        end = min(end + step, len(data))
    return b"".join(parts), end - len(unzip.unused_data), None


def parse_member(data: bytes, start: int) -> list[Found]:
    """Records of the gzip member at ``start``, and gaps for what is damaged in its content.

    All take the bytes of the member. Raises ``ValueError`` if a damaged member has no sound record.
    If only its checksum is wrong, any byte may be, so records need a digest to count as sound.
    """
    plain, end, problem = unpack(data, start)
    unsure = problem is not None and "incorrect" in problem
    found = list(_search(plain, lambda at: [parse_record(plain, at, unsure)], _VERSION))
    if problem:
        if all(part.problem for part in found):
            raise ValueError(problem)
        if not found[-1].problem:
            found.append(Found(len(plain), len(plain), problem))
    return [part._replace(start=start, end=end) for part in found] or [
        Found(start, end, "empty gzip member")]


def _search(data: bytes, parse: Callable[[int], list[Found]],
            candidate: re.Pattern[bytes]) -> Iterator[Found]:
    """What ``parse`` finds from place to place, and the gaps between with the first problem."""
    at, problem, gap = 0, None, 0
    while at < len(data):
        try:
            found = parse(at)
        except ValueError as error:
            problem = problem or str(error)
            following = candidate.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if problem:
            yield Found(gap, at, problem)
        yield from found
        at = gap = found[-1].end
        problem = None
    if problem:
        yield Found(gap, len(data), problem)


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of a file in order, and the gaps between them with the first problem."""
    return _search(data, lambda at: parse_member(data, at) if data.startswith(_MEMBER, at) else [
        parse_record(data, at)], _CANDIDATE)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "start", "end", "problem", "record_type", "record_id", "target_uri",
             "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for row in range(batch.num_rows):
            path, rows, size = batch.column("path")[row].as_py(), [], 0
            for found in salvage(batch.column("content")[row].as_py()):
                get = (found.headers or {}).get
                digest = get("warc-payload-digest", "").partition(":")[2] or None
                length = get("warc-payload-length", "")
                length = int(length) if length.isdecimal() else found.payload and len(found.payload)
                rows.append((path, found.start, found.end, found.problem, get("warc-type"),
                             get("warc-record-id"), get("warc-target-uri"), get("warc-refers-to"),
                             digest, length, found.payload))
                size += len(found.payload or b"")
                if size > 8_000_000 or len(rows) == 10_000:
                    yield as_batch(rows)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all files in a folder, one row each, with their file and bytes.

    Gaps have a ``problem`` and no record; they are the log of what could not be read. A revisit's
    ``payload_bytes`` and ``payload_digest`` are those of the payload that it stands for.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_files, SCHEMA)
