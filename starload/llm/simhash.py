"""Near-duplicates by SimHash fingerprints, found through Golay codewords.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most two bits, then
some segment is equal in both and the next one (in a circle) differs in at most one bit. Segments of
up to 23 bits are decoded by the perfect Golay code: every word is within three bits of one codeword,
and all codewords within four bits of it are one or six. A word one bit away has its own nearest
codeword among those. So each pair shares a key made of the equal segment and a codeword; joined
candidates are then verified by counting the bits that differ.

Equal fingerprints are one node, so that copies never form pairs. Null and empty texts have
fingerprint zero. Repeated rows have equal fingerprints; rows without an id never name a component,
unless it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.components import components
from starload.llm.rows import slices
from starload.session import materialize

ship_by_value(__name__)

HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 2


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles: the bits set in over half of their hashes."""
    words = (text or b"").lower().split()
    shingles = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, 50_000):
        part = words[start:start + 50_000 + shingle_words - 1]
        joined = zip(*(part[n:] for n in range(shingle_words))) if shingles > 1 else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in joined])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8),
                              axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 5) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a signed long) of every row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())],
                                             names=["id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(rows, T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    ).withColumnRenamed("id", id_col)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: zero for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def golay_errors() -> np.ndarray:
    """By syndrome, the errors of up to four bits that lead to a codeword, the smallest first.

    Rows hold six; where there is only one, it repeats.
    """
    words = np.arange(1 << 23, dtype=np.int64)
    weights = np.bitwise_count(words)
    near = words[weights <= 4]
    near = near[np.argsort(np.bitwise_count(near), kind="stable")]
    syndromes = _syndrome(near)
    order = np.argsort(syndromes, kind="stable")
    first = np.searchsorted(syndromes[order], np.arange(2048))
    counts = np.diff([*first, len(near)])
    return near[order][first[:, None] + np.arange(6) % counts[:, None]]


def golay_keys(prints: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, six for each segment; the first of six is the nearest codeword's."""
    parts = [(prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
             for start, width in SEGMENTS]
    keys = []
    for number, equal in enumerate(parts):
        word = parts[(number + 1) % len(parts)]
        codewords = word[:, None] ^ errors[_syndrome(word)]
        keys.append((number << 34) | (equal[:, None] << 12) | (codewords >> 11))
    return np.stack(keys, axis=1)


def _keyed(prints: DataFrame, errors: np.ndarray, nearest: bool) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            keys = golay_keys(values, errors)[:, :, :1 if nearest else 6]
            new = np.ones(keys.shape, dtype=bool)
            new[:, :, 1:] = keys[:, :, 1:] != keys[:, :, :1]
            owners = np.broadcast_to(values[:, None, None], keys.shape)
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(owners[new])],
                                             names=["key", "near" if nearest else "other"])

    return prints.mapInArrow(rows, f"key long, {'near' if nearest else 'other'} long")


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``near``, ``other`` of distinct fingerprints that differ in one or two bits."""
    errors = golay_errors()
    pairs = _keyed(prints, errors, True).join(_keyed(prints, errors, False), "key")
    return pairs.where((F.col("near") != F.col("other"))
                       & (F.bit_count(F.col("near").bitwiseXOR(F.col("other"))) <= MAX_BITS)
                       ).select("near", "other")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id``, the smallest id reachable over links of
    fingerprints that differ in at most two bits."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")),
                           "distinct-fingerprints")
    groups = components(links(distinct.select("fingerprint")))
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
