"""Alignment of two tokenizers over the same text.

Both tokenizers cut the same bytes: a space and then the text. Each token start is looked up among the
other side's tokens of the document, which gives the token that covers it; both directions together give
all pairs of tokens that share bytes. Where the tokens of a pair end at the same byte, a group ends: a
shortest run of tokens that stands for the same bytes on both sides. Such a pair is called a link.

Neither tokenizer joins a non-space with a space or line break after it, so texts are cut there into
pieces, which are aligned on their own; a task remembers them, so that of each document only what is
new is encoded and aligned. A document has no tokens if its text is null or
empty, or if one side does not give back its bytes (such as a text with U+2581, which sentence pieces
write for a space). Repeated rows are aligned each on their own; other columns of the input are not
carried along.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.bpe import SPLIT_PATTERN
from starload.llm.rows import slices

ship_by_value(__name__)

_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# First bytes of characters after which a text is not cut: ASCII controls and spaces, and blocks that
# hold other white space.
_NO_CUT = np.isin(np.arange(256), [*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])

BATCH_BYTES = 1_000_000
# Pieces that are encoded as one string, and that a task remembers.
RUN = 4096
MAX_KNOWN_PIECES = 200_000


class ByteLevelSide:
    """A byte-level BPE tokenizer, from the text of its JSON file.

    Its merges must be numbered in their order, as then the number of a token is its rank.
    """

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        # Such vocabularies write printable bytes as themselves, the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        numbers = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))]
                   for pair in model["merges"]]
        if numbers != sorted(numbers):
            raise ValueError("the tokenizer's merges are not numbered in their order")
        self.bytes = [b""] * (numbers[-1] + 1)
        for token, number in model["vocab"].items():
            if number <= numbers[-1]:
                self.bytes[number] = bytes(map(byte.__getitem__, token))
        self.tokenizer = tiktoken.Encoding("side", pat_str=SPLIT_PATTERN, special_tokens={},
                                           mergeable_ranks={t: n for n, t in enumerate(self.bytes)})
        self.sizes = np.array(list(map(len, self.bytes)))

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_ordinary(text)


class PieceSide:
    """A sentence-piece tokenizer, from its model file. It writes a space before each text."""

    def __init__(self, content: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.bytes = []
        for number in range(self.tokenizer.vocab_size()):
            piece = self.tokenizer.id_to_piece(number)
            byte = _BYTE_PIECE.fullmatch(piece)
            self.bytes.append(bytes([int(byte[1], 16)]) if byte
                              else piece.replace("▁", " ").encode())
        self.sizes = np.array(list(map(len, self.bytes)))

    def encode(self, text: str) -> list[int]:
        """Ids of a text that starts with a space."""
        return self.tokenizer.encode(text[1:], num_threads=1)


def _run(side: ByteLevelSide | PieceSide, pieces: list[bytes]) -> tuple[list[int], list[int]]:
    """Ids of pieces in a row, and how many each has; -1 if they don't give back its bytes."""
    # The word keeps a first space apart, as a tokenizer may add one there.
    text = b" x" + b"".join(pieces)
    ids = side.encode(text.decode())
    if b"".join(map(side.bytes.__getitem__, ids)) == text:
        last = np.searchsorted(np.cumsum(side.sizes[ids]), np.cumsum([2, *map(len, pieces)]))
        return ids[last[0] + 1:], np.diff(last).tolist()
    if len(pieces) == 1:
        return [], [-1]
    parts = [_run(side, [piece]) for piece in pieces]
    return [n for ids, _ in parts for n in ids], [count for _, (count,) in parts]


def _encode(side: ByteLevelSide | PieceSide, runs: list[list[bytes]]
            ) -> tuple[np.ndarray, np.ndarray]:
    found = [_run(side, run) for run in runs]
    return tuple(np.array([n for run in part for n in run], np.int64) for part in zip(*found))


def _tokens(side: ByteLevelSide | PieceSide, ids: np.ndarray, counts: np.ndarray,
            documents: np.ndarray) -> pd.DataFrame:
    """Tokens of all pieces, with their places in a row of all bytes."""
    piece = np.repeat(np.arange(len(counts)), counts)
    end = np.cumsum(side.sizes[ids])
    return pd.DataFrame({"document": documents[piece], "piece": piece, "token": np.arange(len(ids)),
                         "id": ids, "start": end - side.sizes[ids], "end": end})


def _overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes."""
    def covering(of: pd.DataFrame, by: pd.DataFrame) -> np.ndarray:
        return pd.merge_asof(of[["document", "start"]], by[["document", "start", "token"]],
                             on="start", by="document")["token"].to_numpy(np.int64)

    of_a, of_b = covering(a, b), covering(b, a)
    # Tokens that start together find each other from both sides.
    once = a["start"].to_numpy()[of_b] != b["start"].to_numpy()
    return (np.concatenate([a["token"].to_numpy(), of_b[once]]),
            np.concatenate([of_a, b["token"].to_numpy()[once]]))


def _links(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens that end at the same byte, in order."""
    of_a, of_b = _overlaps(a, b)
    same = a["end"].to_numpy()[of_a] == b["end"].to_numpy()[of_b]
    return np.sort(of_a[same]), np.sort(of_b[same])


def _joined(texts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join runs of texts, of the given lengths."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[np.append(0, np.cumsum(counts))]
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets), texts.buffers()[2])


def _places(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, as many as counted."""
    return np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _cut(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in a row, and how many each text has."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    text = data[offsets[0]:offsets[-1]]
    spaces = offsets[0] + np.flatnonzero((text == 32) | (text == 10))
    # Step back to the first byte of the character before.
    before = spaces - 1
    for _ in range(3):
        before -= (data[before] & 0xC0) == 0x80
    is_cut = np.zeros(offsets[-1] + 1, bool)
    is_cut[spaces[~_NO_CUT[data[before]]]] = True
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1,
                                         [None, pa.py_buffer(cuts), texts.buffers()[2]])
    return pieces.dictionary_encode(), np.diff(np.searchsorted(cuts, offsets))


class Aligner:
    """Aligns texts, and remembers the alignment of their pieces."""

    def __init__(self, a: ByteLevelSide, b: PieceSide):
        self.sides = a, b
        # Each id before a comma and before the end of its half of a group.
        self.names = pa.array([f"{n}{end}" for side, last in ((a, "|"), (b, ";"))
                               for n in range(len(side.bytes)) for end in ("," + last)])
        self._clear()

    def _clear(self) -> None:
        self.known = {}
        # Of each piece: its numbers of tokens (-1 if it can't be aligned), its groups as text, and the
        # place and number of its links among all links.
        self.counts, self.groups = np.empty((2, 0), np.int64), pa.array([], pa.string())
        self.first_link, self.n_links = np.empty((2, 0), np.int64)
        self.links = np.empty(0, np.int64)

    def _group_texts(self, a: pd.DataFrame, b: pd.DataFrame, links: tuple[np.ndarray, np.ndarray],
                     pieces: int) -> pa.Array:
        ends = [np.append(0, last + 1) for last in links]
        order = np.empty(len(a) + len(b), np.int64)
        for side, tokens in enumerate((a, b)):
            is_last = np.zeros(len(tokens), np.int64)
            is_last[links[side]] = 1
            group = np.cumsum(is_last) - is_last
            # After the other side's tokens of earlier groups, and b also after those of its own.
            order[np.arange(len(tokens)) + ends[1 - side][group + side]] = (
                2 * tokens["id"] + is_last + side * 2 * len(self.sides[0].bytes))
        counts = [np.bincount(tokens["piece"], minlength=pieces) for tokens in (a, b)]
        return _joined(self.names.take(pa.array(order)), counts[0] + counts[1])

    def _learn(self, pieces: list[bytes], documents: np.ndarray) -> None:
        """Align new pieces. ``documents`` are those in which they stand."""
        # White space at the end of a text would merge with what follows it.
        is_alone = np.array([piece.decode()[-1].isspace() for piece in pieces], bool)
        joined, alone = np.flatnonzero(~is_alone), np.flatnonzero(is_alone)
        runs = [[pieces[n] for n in joined[start:start + RUN]] for start in range(0, len(joined), RUN)]
        runs += [[pieces[n]] for n in alone]
        documents = documents[np.concatenate([joined, alone])]
        coded = [_encode(side, runs) for side in self.sides]
        wrong = np.any([counts < 0 for _, counts in coded], axis=0)
        a, b = [_tokens(side, ids[np.repeat(~wrong, np.maximum(counts, 0))],
                        np.where(wrong, 0, counts), documents)
                for side, (ids, counts) in zip(self.sides, coded)]
        links = _links(a, b)
        n_links = np.bincount(a["piece"].to_numpy()[links[0]], minlength=len(pieces))
        self.known.update((piece, n) for n, piece in enumerate(
            (piece for run in runs for piece in run), len(self.known)))
        self.groups = pa.concat_arrays([self.groups, self._group_texts(a, b, links, len(pieces))])
        self.counts = np.append(self.counts, np.where(wrong, -1, [counts for _, counts in coded]), axis=1)
        self.first_link = np.append(self.first_link,
                                    len(self.links) + np.cumsum(n_links) - n_links)
        self.n_links = np.append(self.n_links, n_links)
        self.links = np.append(self.links, a["id"].to_numpy()[links[0]] * len(self.sides[1].bytes)
                               + b["id"].to_numpy()[links[1]])

    def align(self, texts: pa.StringArray) -> list[pa.Array]:
        """``n_a, n_b, groups, links`` of texts that start with a space or are empty."""
        if len(self.known) > MAX_KNOWN_PIECES:
            self._clear()
        found, counts = _cut(texts)
        documents = np.repeat(np.arange(len(texts)), counts)
        distinct, indices = found.dictionary.to_pylist(), found.indices.to_numpy()
        new = np.array([n for n, piece in enumerate(distinct) if piece not in self.known], np.int64)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[indices[::-1]] = documents[::-1]
            self._learn([distinct[n] for n in new], first[new])
        pieces = np.array(list(map(self.known.__getitem__, distinct)), np.int64)[indices]
        wrong = self.counts[0, pieces] < 0
        if wrong.any():
            kept = ~np.isin(documents, documents[wrong])
            pieces, documents = pieces[kept], documents[kept]
        total = lambda values: np.bincount(documents, values, len(texts)).astype(np.int64)
        groups = _joined(self.groups.take(pa.array(pieces)), np.bincount(documents, minlength=len(texts)))
        n_links = self.n_links[pieces]
        links = self.links[_places(self.first_link[pieces], n_links)]
        ends = pa.array(np.append(0, np.cumsum(total(n_links))), pa.int32())
        return [*(pa.array(total(side[pieces])) for side in self.counts),
                pc.utf8_rtrim(groups, characters=";"), pa.ListArray.from_arrays(ends, pa.array(links))]


def _align_rows(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: bytes
                ) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(ByteLevelSide(byte_level), PieceSide(pieces))
    for batch in slices(batches, "text", BATCH_BYTES):
        yield pa.RecordBatch.from_arrays([batch.columns[0], *aligner.align(batch.column("text"))],
                                         names=["id", "n_a", "n_b", "groups", "links"])


def align(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (a) with a sentence-piece one (b) in every document.

    ``byte_level`` and ``pieces`` are the contents of their files. Columns: ``id_col``; ``n_a, n_b``,
    the numbers of tokens; ``groups``, their ids as text, such as ``a1,a2|b1;a3|b2,b3``; and ``links``, for
    the two tokens that end each group the id of a times the size of b's vocabulary plus the id of b.
    """
    spaced = F.when(F.col(text_col) != "", F.concat(F.lit(" "), text_col)).otherwise("")
    docs = docs.select(F.col(id_col).alias("id"), spaced.alias("text"))
    schema = T.StructType([
        docs.schema["id"], T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
        T.StructField("groups", T.StringType()),
        T.StructField("links", T.ArrayType(T.LongType()))])
    return docs.mapInArrow(lambda batches: _align_rows(batches, byte_level, pieces),
                           schema).withColumnRenamed("id", id_col)


def rate_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``. ``b_size`` is the size of b's vocabulary.

    The count of a link is how often all documents together link its two ids. ``count_sum`` sums it over a
    document's links, and ``n_best`` is how many links have the highest count of their b. Give this a
    stored table, as it is read twice.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(
        F.count("*").alias("count")).withColumn("b", F.col("link") % b_size)
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    rated = counts.join(F.broadcast(best), "b").select(
        "link", "count", (F.col("count") == F.col("best")).cast("long").alias("is_best"))
    # Of two tokens that end together, the shorter one's bytes end the longer one's. So there are at most
    # about as many pairs as bytes in both vocabularies, however large the corpus.
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    found = (rows.select("row", F.explode("links").alias("link")).join(F.broadcast(rated), "link")
             .groupBy("row").agg(F.sum("is_best").alias("n_best"), F.sum("count").alias("count_sum")))
    return rows.drop("links").join(found, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])


def vocabulary_size(pieces: bytes) -> int:
    """Number of ids of a sentence-piece tokenizer."""
    return sentencepiece.SentencePieceProcessor(model_proto=pieces).vocab_size()
