"""Byte-level BPE encoding and decoding of whole documents.

Pre-tokens never run from a non-space character into white space, so every pre-tokenisation, from
wherever it starts, has a boundary there. Long documents are cut at such places; the pieces are
encoded in parallel and their ids joined. As the cuts are safe, pieces need not overlap or be stitched.
A long text without white space stays in one piece, as do shorter documents.

Null and empty texts have no ids. Repeated rows are encoded each on their own. Other columns of the
input are not carried along.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.rows import slices

ship_by_value(__name__)

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
                 r"""\s+(?!\S)|\s+""")

# Python counts U+001C to U+001F as white space, the split pattern does not.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORDS = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")
_AGREED = re.compile(f"{_OTHER}(?={_SPACE})")

CHUNK_CHARS = 65_536
MAX_CACHED_WORDS = 200_000


def read_ranks(path: str) -> bytes:
    """Content of a rank file (``base64-token rank`` lines), to pass to ``encode`` and ``decode``."""
    with open(path, "rb") as file:
        return file.read()


def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in ranks.splitlines() if line)}


class WordCoder(dict):
    """Ids, as int32 bytes, of words with the white space before them; encodes what it misses."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.coder = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN,
                                       mergeable_ranks=_tokens(ranks), special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = np.array(self.coder.encode_ordinary(word), dtype=np.int32).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, _WORDS.findall(text or "")))


def chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut ``text`` about every ``size`` characters, each time where pre-tokenisations agree."""
    start = 0
    while start < len(text):
        agreed = _AGREED.search(text, start + size - 1)
        end = agreed.end() if agreed else len(text)
        yield text[start:end]
        start = end


def _encode_rows(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its ids."""
    coder = WordCoder(ranks)
    for batch in batches:
        for part in slices([batch], batch.schema.names[-1]):
            ids = [coder.ids(text) for text in part.columns[-1].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], column],
                                             names=[*part.schema.names[:-1], "ids"])


def _cut_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            pieces = list(chunks(one.column("text")[0].as_py(), size))
            same = [pa.concat_arrays([column] * len(pieces)) for column in one.columns[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.string())],
                names=[*one.schema.names[:-1], "piece", "text"])


def _with_ids(df: DataFrame, ranks: bytes) -> DataFrame:
    schema = T.StructType([*df.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return df.mapInArrow(lambda batches: _encode_rows(batches, ranks), schema)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every document: ``id_col`` and ``ids`` (array of int).

    Documents over ``chunk_chars`` characters are spread over the cluster in pieces. The ids equal
    those of encoding each text at once, without special tokens.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    whole = _with_ids(docs.where(~is_long), ranks)
    long = docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), "id", "text")
    cut = T.StructType([*long.schema.fields[:-1], T.StructField("piece", T.IntegerType()),
                        T.StructField("text", T.StringType())])
    pieces = long.mapInArrow(lambda batches: _cut_rows(batches, chunk_chars), cut)
    joined = (_with_ids(pieces.repartition("row", "piece"), ranks)
              .groupBy("row", "id").agg(F.sort_array(F.collect_list(F.struct("piece", "ids")))
                                        .alias("pieces"))
              .select("id", F.flatten("pieces.ids").alias("ids")))
    return whole.unionByName(joined).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``bytes``, the joined raw bytes of the tokens in ``ids_col``; null ids give no bytes.

    The bytes of single tokens need not be valid UTF-8, so no text is formed before they are joined.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: raw for raw, rank in _tokens(ranks).items()}
        for part in slices(batches, ids_col):
            raw = [b"".join(map(token.__getitem__, ids or ()))
                   for ids in part.column(ids_col).to_pylist()]
            yield part.append_column("bytes", pa.array(raw, pa.binary()))

    columns = encoded.drop("bytes")
    return columns.mapInArrow(rows, T.StructType([*columns.schema.fields,
                                                  T.StructField("bytes", T.BinaryType())]))
