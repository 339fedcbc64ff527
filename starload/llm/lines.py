"""Removal of lines that many documents share, told by keep bitmaps.

Each line is reduced to a hash of its key (the line without surrounding white space, A-Z in lower
case). The hashes are range-partitioned and sorted by hash, document and position, so that one pass
over each partition sees the documents of a line in order and can tell its first occurrences from
the later ones. A very common line is spread over several partitions; how many documents it has in
each is summed up first, at most two figures from a partition. The result is a compressed bitmap for
each document that loses lines; texts are not moved until the bitmaps are applied.

Null and empty texts are one empty line. Rows that repeat exactly count as one document and get the
same bitmap. Rows with equal ids but different texts, or without ids, are documents of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.rows import arrow_type, row_key, slices
from starload.session import checkpoint_dir

ship_by_value(__name__)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
EDGES = "hash binary, partition int, documents long"


def line_key(line: bytes) -> bytes:
    return line.strip(WHITE_SPACE).lower()


def _hashed_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, rows, positions = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for position, line in enumerate((text or b"").split(b"\n")):
                key = line_key(line)
                if len(key) >= min_chars and len(key.decode(errors="replace")) >= min_chars:
                    hashes.append(xxhash.xxh3_128_digest(key))
                    rows.append(row)
                    positions.append(position)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.binary()), batch.column("row").take(pa.array(rows, pa.int32())),
             pa.array(positions, pa.int32())], names=["hash", "row", "position"])


def _runs(batches: Iterator[pa.RecordBatch]):
    """Each hash of a sorted partition with its ``(hash, (id, text hash), position)`` rows."""
    def rows():
        for batch in batches:
            row = batch.column("row")
            yield from zip(batch.column("hash").to_pylist(),
                           zip(row.field(0).to_pylist(), row.field(1).to_pylist()),
                           batch.column("position").to_pylist())

    return groupby(rows(), key=itemgetter(0))


def _edge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the first and of the last hash of this partition."""
    edges = {}
    for key, run in _runs(batches):
        documents = sum(1 for _ in groupby(run, key=itemgetter(1)))
        edges["first" if not edges else "last"] = (key, documents)
    yield pa.RecordBatch.from_arrays(
        [pa.array([key for key, _ in edges.values()], pa.binary()),
         pa.array([TaskContext.get().partitionId()] * len(edges), pa.int32()),
         pa.array([documents for _, documents in edges.values()], pa.int64())],
        names=["hash", "partition", "documents"])


def _dropped(batches: Iterator[pa.RecordBatch], spread: dict[bytes, tuple[int, int]],
             min_documents: int, keep_first: bool,
             id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows to drop. ``spread`` has the documents and first partition of hashes in several."""
    here = TaskContext.get().partitionId()

    def rows():
        for key, run in _runs(batches):
            total, first_partition = spread.get(key, (0, here))
            if keep_first and first_partition == here:
                first = next(run)
                documents, last, waiting = 1, first[1], []
            else:
                documents, last, waiting = 0, None, []
            for row in run:  # those of the first documents wait until there are enough
                documents += row[1] != last
                last = row[1]
                waiting.append(row)
                if max(documents, total) >= min_documents:
                    yield from waiting
                    waiting.clear()

    out = []
    for row in rows():
        out.append(row)
        if len(out) == 50_000:
            yield _as_batch(out, id_type)
            out = []
    yield _as_batch(out, id_type)


def _as_batch(rows: list, id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[1][0] for row in rows], id_type),
         pa.array([row[1][1] for row in rows], pa.int64()),
         pa.array([row[2] for row in rows], pa.int32())], names=["id", "text_hash", "position"])


def _bitmap(positions: list[int]) -> bytes:
    keep = np.ones((max(positions) // 8 + 1) * 8, dtype=bool)  # whole bytes
    keep[positions] = False
    return zlib.compress(np.packbits(keep).tobytes())


def dropped_lines(bitmap: bytes | None) -> np.ndarray:
    """Positions of the lines that a keep bitmap drops; lines beyond its end stay."""
    if bitmap is None:
        return np.empty(0, dtype=np.int64)
    kept = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
    return np.flatnonzero(kept == 0)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_documents: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``row`` (see ``row_key``) and ``keep``.

    A line is dropped if its key has ``min_chars`` code points or more and is found in
    ``min_documents`` documents or more; ``keep_first`` spares its first occurrence.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(row_key(id_col, text_col).alias("row"),
                        F.col(text_col).cast("binary").alias("text"))
    id_type, arrow_id = docs.schema[id_col].dataType, arrow_type(docs, id_col)
    row_type = T.StructType([T.StructField("id", id_type), T.StructField("text_hash", T.LongType())])
    hashed = texts.mapInArrow(lambda batches: _hashed_lines(batches, min_chars), T.StructType([
        T.StructField("hash", T.BinaryType()), T.StructField("row", row_type),
        T.StructField("position", T.IntegerType())]))
    # The checkpoint keeps partitions and order, which both passes below rely on.
    ordered = (hashed.repartitionByRange("hash", "row")
               .sortWithinPartitions("hash", "row", "position").checkpoint())

    spread = (ordered.mapInArrow(_edge_runs, EDGES).groupBy("hash")
              .agg(F.sum("documents").alias("documents"), F.min("partition").alias("first"),
                   F.count("*").alias("partitions")).where("partitions > 1").collect())
    totals = {bytes(row.hash): (row.documents, row.first) for row in spread}
    positions = (ordered.mapInArrow(
        lambda batches: _dropped(batches, totals, min_documents, keep_first, arrow_id),
        T.StructType([*row_type.fields, T.StructField("position", T.IntegerType())]))
        .groupBy(F.struct("id", "text_hash").alias("row"))
        .agg(F.collect_set("position").alias("positions")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [_bitmap(positions) for positions in batch.column("positions").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(maps, pa.binary())],
                                             names=["row", "keep"])

    return positions.mapInArrow(packed, T.StructType([T.StructField("row", row_type),
                                                      T.StructField("keep", T.BinaryType())]))


def without_lines(text: bytes | None, bitmap: bytes | None) -> tuple[bytes, int, int]:
    """The text without its dropped lines, its lines before, and those dropped."""
    found = (text or b"").split(b"\n")
    dropped = set(dropped_lines(bitmap).tolist()).intersection(range(len(found)))
    kept = [line for position, line in enumerate(found) if position not in dropped]
    return b"\n".join(kept), len(found), len(dropped)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with the lines that stay, and with ``n_lines`` and ``n_dropped`` added.

    Null texts that lose nothing stay null. Columns of those names in ``docs`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    paired = docs.select(row_key(id_col, text_col).alias("row"), F.struct(*names).alias("doc")
                         ).join(bitmaps, "row", "left")
    work = paired.select("doc.*", F.col("keep").alias("__keep"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts, keeps = batch.column(text_col), batch.column("__keep")
            done = [without_lines(text, keep) for text, keep in
                    zip(texts.cast(pa.binary()).to_pylist(), keeps.to_pylist())]
            kept = pa.array([None if whole is None and not count else text for (text, _, count), whole
                             in zip(done, texts)], pa.binary()).cast(pa.string())
            columns = [kept if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([n for _, n, _ in done], pa.int64()),
                 pa.array([n for _, _, n in done], pa.int64())],
                names=[*names, "n_lines", "n_dropped"])

    return work.mapInArrow(rows, schema)
