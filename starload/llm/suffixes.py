"""Removal of long byte strings that occur more than once, found by sorting suffixes.

A string of ``LENGTH`` bytes belongs to the run of bytes inside it with the smallest hash, its anchor.
Neighbouring strings with the same anchor form a passage. Equal strings have equal anchors, so only
passages that share an anchor can have a string in common, and the corpus is split by anchor instead
of sorted as a whole:

* Passages that are equal as a whole are counted by their hashes. All their strings are repeated.
* Different passages with the same anchor are compared by a suffix sort. It starts with the suffixes
  in order of their first bytes and merges runs that agree there. Two suffixes are compared by
  binary search for their common extension, with polynomial hashes of prefixes. All neighbours in the
  result are then checked byte by byte, and after a hash collision the sort is done anew.
* Where very many different passages share an anchor, they are first cut into parts whose strings hold
  the anchor at nearly the same place. Such strings have most of their bytes in common, which serve as a
  longer anchor. This goes on until the suffix sort can take each group.

Null texts count as empty. Matches never cross documents. Rows that repeat exactly are documents of
their own, so all of a repeated long text is removed. Extra columns are not carried along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.rows import row_key, slices
from starload.session import materialize

ship_by_value(__name__)

LENGTH = 200
ANCHOR_BYTES = 32
#: Texts are read in parts of so many bytes, which overlap by all but one byte of a string.
PART_BYTES = 1 << 19
#: Groups of more passages than this are split by longer anchors before they are sorted.
MAX_COMPARED = 1_000
SORTED_AT_ONCE = 2_000_000  # bytes
COUNTED_AT_ONCE = 400_000  # passages

PASSAGE = ["anchor", "id", "text_hash", "start"]
_PLACE_BITS = np.uint64((1 << 20) - 1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64))
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def passages(text: bytes, length: int, anchor_bytes: int) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, anchor hash and anchor's place of each passage; ``anchor_bytes`` is a power of two."""
    for begin in range(0, max(0, len(text) - length + 1), PART_BYTES):
        part = text[begin:begin + PART_BYTES + length - 1]
        hashes, covered = np.frombuffer(part, np.uint8).astype(np.uint64) + np.uint64(1), 1
        factor = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
        while covered < anchor_bytes:  # the hash of twice as many bytes from two halves
            hashes = hashes[:-covered] * factor + hashes[covered:]
            factor, covered = factor * factor, 2 * covered
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_min(hashes & ~_PLACE_BITS | places, length - anchor_bytes + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        ends = np.append(starts[1:], len(least)) + length - 1
        found = (least[starts] & _PLACE_BITS).astype(np.int64)
        yield from zip((starts + begin).tolist(), (ends + begin).tolist(),
                       hashes[found].view(np.int64).tolist(), (found + begin).tolist())


class SuffixSorter:
    """Sorts suffixes of a buffer by their first ``length`` bytes."""

    def __init__(self, data: bytes, length: int, seed: int = 0, collide: bool = False):
        self.length = length
        self.bytes = np.frombuffer(data + bytes(length), np.uint8)
        base = np.uint64(np.random.default_rng(seed).integers(1 << 62, 1 << 63) | 1)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        size = len(self.bytes)
        powers = np.cumprod(np.append(np.uint64(1), np.full(size, base)), dtype=np.uint64)
        self.scale = np.cumprod(np.append(np.uint64(1), np.full(size, inverse)), dtype=np.uint64)
        values = self.bytes.astype(np.uint64) + np.uint64(1)
        if collide:  # for tests: hashes that only tell lengths apart
            values[:] = 1
        self.prefixes = np.append(np.uint64(0), np.cumsum(values * powers[:-1], dtype=np.uint64))

    def _hash(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.prefixes[start + size] - self.prefixes[start]) * self.scale[start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension from ``a`` and ``b``, at most ``length``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) >> 1
            same = self._hash(a, middle) == self._hash(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray | bool) -> np.ndarray:
        size = self.common(a, b)
        return np.where(size == self.length, ties, self.bytes[a + size] < self.bytes[b + size])

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Mergesort, after an ordering by the first 16 bytes."""
        heads = np.lib.stride_tricks.sliding_window_view(self.bytes, 8)
        first, second = (np.ascontiguousarray(heads[starts + n]).view(">u8").ravel().astype(np.uint64)
                         for n in (0, 8))
        order = np.lexsort((second, first))
        starts, first, second = starts[order], first[order], second[order]
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(starts)))
        begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            at = np.flatnonzero(size > width)
            inside = at - begin[at]
            run = inside // width
            is_left = run % 2 == 0
            end = begin[at] + size[at]
            other = np.minimum(begin[at] + np.where(is_left, run + 1, run - 1) * width, end)
            low, high = other.copy(), np.minimum(other + width, end)
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                # Of equal suffixes, those in the left run come first.
                goes_first = self._before(starts[middle], starts[at[open_]], ~is_left[open_])
                low[open_] = np.where(goes_first, middle + 1, low[open_])
                high[open_] = np.where(goes_first, high[open_], middle)
            target = begin[at] + (run // 2) * 2 * width + inside % width + low - other
            merged = starts.copy()
            merged[target] = starts[at]
            starts, width = merged, 2 * width
        return starts

    def repeated(self, starts: np.ndarray) -> np.ndarray | None:
        """Starts whose first ``length`` bytes another one has too; None after a hash collision."""
        ordered = self.sort(starts)
        a, b = ordered[:-1], ordered[1:]
        size = self.common(a, b)
        rows = np.lib.stride_tricks.sliding_window_view(self.bytes, self.length)
        for begin in range(0, len(a), 50_000):
            part = slice(begin, begin + 50_000)
            differ = rows[a[part]] != rows[b[part]]
            real = np.where(differ.any(axis=1), differ.argmax(axis=1), self.length)
            if (real != size[part]).any():
                return None
        if (self.bytes[a + size] > self.bytes[b + size])[size < self.length].any():
            return None
        equal = size == self.length
        return ordered[np.append(equal, False) | np.append(False, equal)]


def repeated_spans(pieces: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """``(piece, start, end)`` of runs covered by strings that occur twice or more in ``pieces``."""
    sizes = np.array([len(piece) for piece in pieces])
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owners = np.repeat(np.arange(len(pieces)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owners]
    seed, found = 0, None
    while found is None:
        found = SuffixSorter(b"".join(pieces), length, seed).repeated(starts)
        seed += 1
    found = np.sort(found)
    if not len(found):
        return
    owner = np.searchsorted(offsets, found, side="right") - 1
    new = np.append(True, (found[1:] > found[:-1] + 1) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1
    inside = found - offsets[owner]
    yield from zip(owner[first].tolist(), inside[first].tolist(), (inside[last] + length).tolist())


def _passage_rows(batches: Iterator[pa.RecordBatch], length: int,
                  anchor_bytes: int) -> Iterator[pa.RecordBatch]:
    """Passages with their number of ``copies`` in a part of this partition.

    One of several copies has their number, the others have none: that they are repeated is settled,
    and however common a passage is, few of its copies need to meet those of other partitions.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in slices(batches, "text", 2_000_000):
        rows, starts, ends, anchors, hashes = [], [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for start, end, anchor, _ in passages(text or b"", length, anchor_bytes):
                rows.append(row)
                starts.append(start)
                ends.append(end)
                anchors.append(anchor)
                hashes.append(xxhash.xxh3_64_intdigest(text[start:end]))
        taken = pa.array(rows, pa.int32())
        waiting.append(pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(np.array(hashes, np.uint64).view(np.int64)),
             batch.column("id").take(taken), batch.column("text_hash").take(taken),
             pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
            names=["anchor", "hash", "id", "text_hash", "start", "end"]))
        if sum(part.num_rows for part in waiting) > COUNTED_AT_ONCE:
            yield from _with_copies(waiting)
            waiting = []
    if waiting:
        yield from _with_copies(waiting)


def _with_copies(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors, hashes = (np.concatenate([part.column(name).to_numpy() for part in parts])
                       for name in ("anchor", "hash"))
    order = np.lexsort((hashes, anchors))
    first = np.flatnonzero(np.append(True, (np.diff(anchors[order]) != 0) | (np.diff(hashes[order]) != 0))
                           [:len(order)])
    copies = np.zeros(len(order), np.int64)
    copies[order[first]] = np.diff(np.append(first, len(order)))
    for part in parts:
        yield part.append_column("copies", pa.array(copies[:part.num_rows]))
        copies = copies[part.num_rows:]


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted passage."""
    for batch in slices(batches, "text"):
        wanted = batch.column("wanted").to_pylist()
        rows = pa.array(np.repeat(np.arange(len(wanted)), [len(spans) for spans in wanted]))
        spans = [(span["anchor"], span["crowded"], span["start"], text[span["start"]:span["end"]])
                 for text, found in zip(batch.column("text").to_pylist(), wanted) for span in found]
        anchors, crowded, starts, pieces = zip(*spans) if spans else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(crowded, pa.bool_()), batch.column("id").take(rows),
             batch.column("text_hash").take(rows), pa.array(starts, pa.int64()),
             pa.array(pieces, pa.binary())], names=["anchor", "crowded", "id", "text_hash", "start", "piece"])


def _compare_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of passages, which arrive sorted by ``PASSAGE``.

    Documents that repeat with their id bring the same passages again; those are left out.
    """
    def compared(table: pa.Table) -> pa.RecordBatch:
        keys = list(zip(*(table.column(name).to_pylist() for name in PASSAGE)))
        table = table.take([n for n, key in enumerate(keys) if not n or key != keys[n - 1]])
        spans = list(repeated_spans(table.column("piece").to_pylist(), length))
        rows, starts, ends = (np.array(column, np.int64) for column in zip(*spans)) if spans else [
            np.empty(0, np.int64)] * 3
        found = table.select(["id", "text_hash"]).take(pa.array(rows)).combine_chunks()
        base = table.column("start").to_numpy()[rows]
        columns = [column.combine_chunks() for column in found.columns]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        return pa.RecordBatch.from_arrays([*columns, pa.array(base + starts), pa.array(base + ends)],
                                          names=["id", "text_hash", "start", "end"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(part.column("piece").nbytes for part in waiting) < SORTED_AT_ONCE:
            continue
        table = pa.Table.from_batches(waiting)
        anchors = table.column("anchor").to_numpy()
        whole = np.flatnonzero(anchors != anchors[-1])  # the last anchor may go on
        done = int(whole[-1]) + 1 if len(whole) else 0
        begin = 0
        step = max(1, len(anchors) * SORTED_AT_ONCE // table.column("piece").nbytes)
        while begin < done:
            end = min(begin + step, done)
            while end < done and anchors[end] == anchors[end - 1]:
                end += 1
            yield compared(table.slice(begin, end - begin))
            begin = end
        waiting = table.slice(done).to_batches()
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def parts(piece: bytes, length: int, anchor_bytes: int,
          width: int) -> Iterator[tuple[int, bytes, int]]:
    """Cut a passage into parts whose strings hold the anchor at one of ``width`` places.

    Gives each part's start and bytes, and the hash of what all strings with these places share. Equal
    strings of different passages come into parts with the same hash.
    """
    (_, _, _, anchor), = passages(piece, length, anchor_bytes)
    last = len(piece) - length
    for low in range(max(0, anchor - last) // width * width, anchor + 1, width):
        high = min(low + width - 1, length - anchor_bytes)  # the anchor's places inside a string
        shared = piece[anchor - low:anchor - high + length]
        start, end = max(0, anchor - high), min(last, anchor - low) + length
        yield start, piece[start:end], xxhash.xxh3_64_intdigest(shared, low)


def _part_rows(batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int,
               width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "piece", 1_000_000):
        found = [(row, *part) for row, piece in enumerate(batch.column("piece").to_pylist())
                 for part in parts(piece, length, anchor_bytes, width)]
        rows, starts, pieces, anchors = zip(*found) if found else [()] * 4
        rows = np.array(rows, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(anchors, np.uint64).view(np.int64)), batch.column("id").take(pa.array(rows)),
             batch.column("text_hash").take(pa.array(rows)),
             pa.array(batch.column("start").to_numpy()[rows] + np.array(starts, np.int64)),
             pa.array(pieces, pa.binary())], names=[*PASSAGE, "piece"])


def split_crowded(crowded: DataFrame, length: int, anchor_bytes: int,
                  max_compared: int) -> tuple[DataFrame, DataFrame]:
    """Split passages, given as ``PASSAGE`` and ``piece``, until each anchor has few different ones.

    Returns the parts that are left to compare, and those that are repeated as a whole. At the latest
    when parts are single strings, all parts with one anchor are equal.
    """
    crowded, width = crowded.dropDuplicates(PASSAGE), 1 << (length - anchor_bytes).bit_length()
    compare = repeated = crowded.limit(0)
    while width > 1 and not crowded.isEmpty():
        width //= 2
        found = materialize(crowded.mapInArrow(
            lambda batches, width=width: _part_rows(batches, length, anchor_bytes, width),
            crowded.schema), "passage-parts")
        # Equal parts are told by their bytes; one of them stands for the others.
        contents = materialize(found.groupBy("anchor", "piece").agg(
            F.count("*").alias("copies"), F.min(F.struct(*PASSAGE[1:])).alias("first")), "part-contents")
        repeated = repeated.unionByName(found.join(
            contents.where("copies > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi"))
        groups = contents.groupBy("anchor").agg(F.count("*").alias("others")).where("others > 1")
        left = contents.join(groups, "anchor").select("anchor", "first.*", "piece", "others")
        compare = compare.unionByName(
            left.where(F.col("others") <= (max_compared if width > 1 else F.col("others"))).drop("others"))
        crowded = left.where(F.col("others") > max_compared).drop("others")
    return compare, repeated


def repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
            anchor_bytes: int = ANCHOR_BYTES, max_compared: int = MAX_COMPARED) -> DataFrame:
    """Spans of bytes covered by repeated strings: ``row`` (see ``row_key``) and ``spans``, an array
    of ``start`` and ``end`` which may overlap. Documents without any have no row."""
    field = lambda name, kind: T.StructField(name, kind)
    owner = [field("id", docs.schema[id_col].dataType), field("text_hash", T.LongType())]
    span = [field("start", T.LongType()), field("end", T.LongType())]
    texts = docs.select(row_key(id_col, text_col).alias("row"),
                        F.col(text_col).cast("binary").alias("text"))
    flat = texts.select("row.id", "row.text_hash", "text")
    found = flat.mapInArrow(
        lambda batches: _passage_rows(batches, length, anchor_bytes),
        T.StructType([field("anchor", T.LongType()), field("hash", T.LongType()), *owner, *span,
                      field("copies", T.LongType())]))

    of_anchor, of_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "hash")
    met = (found.where("copies > 0").repartition("anchor").select(
        "*", F.sum("copies").over(of_content).alias("all_copies"),
        F.row_number().over(of_content.orderBy("id", "text_hash", "start")).alias("place"),
        F.sum("copies").over(of_anchor).alias("total"),
        F.count("*").over(of_anchor).alias("passages"),
        (F.min("hash").over(of_anchor) != F.max("hash").over(of_anchor)).alias("differ"))
        .where("total > 1"))
    settled = found.where("copies = 0").select("id", "text_hash", "start", "end", *(
        F.lit(None).cast(kind).alias(name)
        for name, kind in (("anchor", "long"), ("wanted", "boolean"), ("crowded", "boolean"))),
        F.lit(True).alias("whole"))
    # One passage of each content stands for its copies.
    known = materialize(met.select(
        "id", "text_hash", "start", "end", "anchor",
        (F.col("differ") & (F.col("place") == 1)).alias("wanted"),
        (F.col("passages") > max_compared).alias("crowded"), (F.col("all_copies") > 1).alias("whole"))
        .where("wanted or whole").unionByName(settled), "shared-passages")

    wanted = (known.where("wanted").groupBy(F.struct("id", "text_hash").alias("row"))
              .agg(F.collect_list(F.struct("anchor", "crowded", "start", "end")).alias("wanted")))
    pieces = texts.join(wanted, "row").select("row.id", "row.text_hash", "text", "wanted").mapInArrow(
        _cut_rows, T.StructType([field("anchor", T.LongType()), field("crowded", T.BooleanType()),
                                 *owner, span[0], field("piece", T.BinaryType())]))
    few = pieces.where("not crowded").drop("crowded")
    spans = known.where("whole").select("id", "text_hash", "start", "end")
    if not known.where("wanted and crowded").isEmpty():
        compare, repeated = split_crowded(pieces.where("crowded").drop("crowded"), length, anchor_bytes,
                                          max_compared)
        few = few.unionByName(compare)
        spans = spans.unionByName(repeated.select(
            "id", "text_hash", "start", (F.col("start") + F.length("piece")).alias("end")))
    spans = spans.unionByName(
        few.repartition("anchor").sortWithinPartitions(*PASSAGE)
        .mapInArrow(lambda batches: _compare_rows(batches, length), T.StructType([*owner, *span])))
    return (spans.groupBy(F.struct("id", "text_hash").alias("row"))
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans, in order."""
    runs: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [tuple(run) for run in runs]


def remove(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id_col``, the ``kept`` bytes, and ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    ``kept`` is binary: the bytes left of a character may not be valid by themselves.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            done = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text, runs = text or b"", merged(found or [])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                done.append((kept, len(text), len(text) - len(kept), len(runs)))
            kept, *counts = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()),
                 *(pa.array(column, pa.int64()) for column in counts)],
                names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    texts = docs.select(row_key(id_col, text_col).alias("row"),
                        F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("kept", T.BinaryType()),
                           *(T.StructField(name, T.LongType())
                             for name in ("n_bytes", "n_removed", "n_spans"))])
    return (texts.join(spans, "row", "left").select("row.id", "text", "spans")
            .mapInArrow(rows, schema).withColumnRenamed("id", id_col))
