"""Benchmark passages in a corpus, also those with some edits.

A window as long as a benchmark item is opened wherever a document holds one of the pieces that the
item is cut into; with one piece more than the edits allowed, at least one piece is always intact.
Windows are embedded by random walks (CGK: each step copies a character and moves on or stays, by a
random bit for the step and character), which turns few edits into few differing places. A window is
a candidate if it agrees with the item at all sampled places of at least one of many samples. The
candidates are then verified by their exact edit distance.

The edits allowed are a share of an item's length, whatever that is. Items under ``SHORT_CHARS`` characters
would be found inside much unrelated text, so they are matched only where they stand between word
boundaries or, if they have no letter or digit, fill a line.

Case is ignored. Null and empty documents hold nothing, and null and blank items are not searched for.
Repeated documents each have their own results; repeated items are searched for once.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.rows import arrow_type, row_key, slices

ship_by_value(__name__)

MAX_EDIT_RATE = 0.08
SHORT_CHARS = 24
#: Independent embeddings, samples of each, and places in a sample: measured recall is over 0.95.
EMBEDDINGS, SAMPLES, PLACES = 4, 16, 4
#: Items are shipped to the tasks in blocks of at most so many characters.
BLOCK_CHARS = 4_000_000
WINDOWS_AT_ONCE = 4_096

# Thai to Lao, Myanmar, Khmer, Hiragana and Han: written without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u309f"
                       "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def edits_allowed(item: str, rate: float) -> int:
    return int(len(item) * rate)


def _in_word(char: str) -> bool:
    """Whether a character forms a word with its neighbours, so that no boundary is between them."""
    return unicodedata.category(char)[0] in "LMN" and not _UNSPACED.match(char)


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a part of ``text`` is between word boundaries or, without any word, fills a line."""
    before, after = text[start - 1:start] or "\n", text[end:end + 1] or "\n"
    if not any(map(str.isalnum, text[start:end])):
        return before in "\r\n" and after in "\r\n"
    return not (_in_word(before) and _in_word(text[start])
                or _in_word(text[end - 1]) and _in_word(after))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any part of ``text``, and where the first such part ends.

    Columns of the distance table are kept as bit vectors of their vertical differences.
    """
    full = (1 << len(pattern)) - 1
    masks: dict[str, int] = {}
    for place, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << place
    up, down, edits = full, 0, len(pattern)
    best, last = (edits, 0), 1 << (len(pattern) - 1)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        edits += bool(plus & last) - bool(minus & last)
        if edits < best[0]:
            best = edits, end
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = (minus | ~(diagonal | plus)) & full, plus & diagonal
    return best


def distance(a: str, b: str) -> int:
    """Edits between two short strings."""
    row = list(range(len(b) + 1))
    for n, char in enumerate(a, 1):
        diagonal, row[0] = row[0], n
        for m, other in enumerate(b, 1):
            diagonal, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, diagonal + (char != other))
    return row[-1]


def locate_alone(item: str, text: str, start: int, allowed: int) -> tuple[int, int, int] | None:
    """Like ``locate``, of the parts of ``text`` that stand alone."""
    end = start + len(item)
    found = [(distance(item, text[first:last]), first, last)
             for first in range(max(0, start - allowed), start + allowed + 1)
             for last in range(max(first + 1, end - allowed), min(len(text), end + allowed) + 1)
             if stands_alone(text, first, last)]
    edits, first, last = min(found, default=(allowed + 1, 0, 0))
    return (first, last, edits) if edits <= allowed else None


def locate(item: str, text: str, start: int, allowed: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best match near ``start``, if it has few enough edits."""
    if len(item) < SHORT_CHARS:
        return locate_alone(item, text, start, allowed)
    first = max(0, start - allowed)
    region = text[first:start + len(item) + allowed]
    edits, end = best_match(item, region)
    if edits > allowed:
        return None
    _, length = best_match(item[::-1], region[:end][::-1])
    return first + end - length, first + end, edits


class Embedding:
    """Random walks over strings, and the samples that are taken of them."""

    def __init__(self, seed: int, longest: int):
        random = np.random.default_rng(seed)
        self.moves = random.integers(0, 2, (2 * longest, 256), dtype=np.int64)
        self.places = random.random((SAMPLES, PLACES))

    def samples(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sampled characters of each string: strings x samples x places."""
        steps = 2 * int(lengths.max())
        walk, rows = np.empty((steps, len(codes)), dtype=np.uint8), np.arange(len(codes))
        at = np.zeros(len(codes), dtype=np.int64)
        for step in range(steps):
            walk[step] = codes[rows, at]
            at += self.moves[step][walk[step]]
        places = (self.places[None] * (2 * lengths[:, None, None])).astype(np.int64)
        return walk[places, rows[:, None, None]]


def _codes(texts: list[str], width: int) -> np.ndarray:
    """Characters folded to bytes 1 to 255, padded with zeros."""
    out = np.zeros((len(texts), width), dtype=np.uint8)
    for row, text in enumerate(texts):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        out[row, :len(points)] = points % 255 + 1
    return out


class Searcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[object, str]], rate: float):
        self.items, self.rate = items, rate
        self.pieces = ahocorasick.Automaton()
        for number, (_, item) in enumerate(items):
            count = edits_allowed(item, rate) + 1
            size = len(item) // count
            for start in range(0, size * count, size):
                piece = item[start:start + size]
                self.pieces.add_word(piece, (*self.pieces.get(piece, ()), (number, start)))
        self.pieces.make_automaton()
        self.lengths = np.array([len(item) for _, item in items])
        width = 2 * int(self.lengths.max()) + 1
        self.width = width
        self.embeddings = [Embedding(seed, int(self.lengths.max())) for seed in range(EMBEDDINGS)]
        codes = _codes([item for _, item in items], width)
        self.samples = [e.samples(codes, self.lengths) for e in self.embeddings]

    def windows(self, text: str) -> set[tuple[int, int]]:
        """Item numbers and the places where a window for them starts."""
        found = set()
        for end, owners in self.pieces.iter(text):
            for number, offset in owners:
                item = self.items[number][1]
                allowed = edits_allowed(item, self.rate)
                start = max(0, end + 1 - len(item) // (allowed + 1) - offset)
                if allowed or len(item) >= SHORT_CHARS or stands_alone(text, start, end + 1):
                    found.add((number, start))
        return found

    def similar(self, texts: list[str], windows: list[tuple[int, int, int]]) -> np.ndarray:
        """Which ``(text, item, start)`` windows agree with their item in some sample."""
        numbers = np.array([number for _, number, _ in windows])
        lengths = self.lengths[numbers]
        codes = _codes([texts[row][start:start + length]
                        for (row, _, start), length in zip(windows, lengths)], self.width)
        agree = np.zeros(len(windows), dtype=bool)
        for embedding, samples in zip(self.embeddings, self.samples):
            rest = np.flatnonzero(~agree)
            if len(rest):
                own = embedding.samples(codes[rest], lengths[rest])
                agree[rest] = (own == samples[numbers[rest]]).all(axis=2).any(axis=1)
        return agree

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item, start, end, edits)`` of matches; those of an item never overlap."""
        def candidates():
            waiting: list[tuple[int, int, int]] = []
            for row, text in enumerate(texts):
                waiting += [(row, *window) for window in sorted(self.windows(text))]
                while len(waiting) >= WINDOWS_AT_ONCE or waiting and row == len(texts) - 1:
                    part, waiting = waiting[:WINDOWS_AT_ONCE], waiting[WINDOWS_AT_ONCE:]
                    yield from (part[n] for n in np.flatnonzero(self.similar(texts, part)))
            if waiting:
                yield from (waiting[n] for n in np.flatnonzero(self.similar(texts, waiting)))

        last = (-1, -1, 0)
        for row, number, start in candidates():
            item = self.items[number][1]
            allowed = edits_allowed(item, self.rate)
            if last[:2] == (row, number) and start + allowed < last[2]:
                continue  # inside the match before
            if found := locate(item, texts[row], start, allowed):
                if last[:2] != (row, number) or found[0] >= last[2]:
                    last = (row, number, found[1])
                    yield (row, number, *found)


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Lower-cased items in blocks of bounded size, read one after another."""
    items = (benchmark.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
             .where(F.length("text") > 0).distinct().orderBy("id", "text"))
    block, size = [], 0
    for row in items.toLocalIterator():
        if row.text.isspace():
            continue
        block.append((row.id, row.text.lower()))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text",
          max_edit_rate: float = MAX_EDIT_RATE) -> DataFrame:
    """Places where documents hold benchmark items; documents without any have no rows.

    Returns ``row`` (see ``row_key``), ``item_id``, ``start`` and ``end`` in characters of the
    lower-cased text, and ``edits``, at most ``max_edit_rate`` of the item's length.
    """
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([
        texts.schema["row"], T.StructField("item_id", benchmark.schema[item_id_col].dataType),
        *(T.StructField(name, T.LongType()) for name in ("start", "end", "edits"))])
    empty = docs.sparkSession.createDataFrame([], schema)
    item_type = arrow_type(benchmark, item_id_col)

    def search(block: list[tuple]):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(block, max_edit_rate)
            for batch in slices(batches, "text"):
                lower = [(text or "").lower() for text in batch.column("text").to_pylist()]
                found = list(searcher.search(lower))
                owners, numbers, *spans = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(owners, pa.int32())),
                     pa.array([searcher.items[number][0] for number in numbers], item_type),
                     *(pa.array(column, pa.int64()) for column in spans)],
                    names=["row", "item_id", "start", "end", "edits"])

        return texts.mapInArrow(rows, schema)

    for block in item_blocks(benchmark, item_id_col, item_text_col):
        empty = empty.unionByName(search(block))
    return empty
