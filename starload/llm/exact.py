"""Exact deduplication by naming blocks of text with integers.

White space is deleted from each text and the rest cut into blocks of fixed size. Equal blocks get
one integer name; then adjacent names are paired and equal pairs named anew, until one name stands
for the whole document. Two documents share it only if their texts are equal: block contents, not
hashes, decide. A hash only leads an occurrence to its name, and contents whose hashes collide are
told apart by joining on the content itself.

Null texts count as empty, and empty texts are equal. Rows that repeat with their id are copies like
any others: one of them stays. Rows without an id lose ties against rows that have one. Only the
columns named by ``duplicates`` are returned.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starload.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_CHARS = 65_536


def without_white_space(text: Column) -> Column:
    return reduce(lambda rest, char: F.replace(rest, F.lit(char), F.lit("")), WHITE_SPACE,
                  F.coalesce(text, F.lit("")))


def _blocks(squeezed: Column, block_chars: int) -> Column:
    cut = F.regexp_extract_all(squeezed, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.length(squeezed) > block_chars, cut).otherwise(F.array(squeezed))


def _named(contents: DataFrame, label: str) -> DataFrame:
    """Give every row an integer name in sort order; stored, so that names never change."""
    ordered = contents.sortWithinPartitions(*contents.columns)
    return materialize(ordered.withColumn("name", F.monotonically_increasing_id()), label)


def _name_blocks(texts: DataFrame, block_chars: int,
                 content_hash: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``texts`` with one ``name`` for each block, ``position`` and number of ``blocks``."""
    squeezed = texts.withColumn("squeezed", without_white_space(F.col("text")))
    blocks = (squeezed.select(F.explode(_blocks(F.col("squeezed"), block_chars)).alias("content"))
              .select(content_hash(F.col("content")).alias("hash"), "content"))
    contents = blocks.groupBy("hash").agg(F.sort_array(F.collect_set("content")).alias("contents"))
    # The content is only kept where several share a hash.
    told_apart = F.when(F.size("contents") > 1, F.col("contents")).otherwise(
        F.array(F.lit(None).cast("string")))
    names = _named(contents.select("hash", F.posexplode(told_apart).alias("rank", "content")),
                   "block-names")
    collisions = materialize(names.where("content is not null").select("hash", "content", "rank"),
                             "block-collisions")

    found = (squeezed
             .select("id", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                     F.sha2("squeezed", 256).alias("sha256"),
                     F.monotonically_increasing_id().alias("row"),
                     _blocks(F.col("squeezed"), block_chars).alias("contents"))
             .select("id", "chars", "sha256", "row", F.size("contents").alias("blocks"),
                     F.posexplode("contents").alias("position", "content"))
             .withColumn("hash", content_hash(F.col("content")))
             .join(collisions, ["hash", "content"], "left")
             .select("id", "chars", "sha256", "row", "blocks", "position", "hash",
                     F.coalesce("rank", F.lit(0)).alias("rank")))
    return materialize(found.join(names.select("hash", "rank", "name"), ["hash", "rank"])
                       .drop("hash", "rank"), "named-blocks")


def _name_pairs(rows: DataFrame) -> DataFrame:
    """Halve each document's names: each pair of neighbours gets one name."""
    side = lambda odd: F.max(F.when(F.col("position") % 2 == odd, F.col("name")))
    pairs = (rows.groupBy("id", "chars", "sha256", "row", "blocks",
                          F.floor(F.col("position") / 2).cast("int").alias("half"))
             .agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")))
    names = _named(pairs.select("left", "right").distinct(), "pair-names")
    return materialize(
        pairs.join(names, ["left", "right"])
        .select("id", "chars", "sha256", "row", F.ceil(F.col("blocks") / 2).cast("int")
                .alias("blocks"), F.col("half").alias("position"), "name"), "named-pairs")


def identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_chars: int = BLOCK_CHARS,
               content_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``id``, ``chars`` of the original, ``sha256`` of the text without white
    space, ``row`` number, and ``level`` and ``name``, which together identify that text."""
    rows = _name_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                        block_chars, content_hash)
    level, done = 0, []
    while True:
        done.append(rows.where("blocks = 1").withColumn("level", F.lit(level)))
        rest = rows.where("blocks > 1")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done).drop("blocks", "position")
        rows, level = _name_pairs(rest), level + 1


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_chars: int = BLOCK_CHARS,
               content_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which row stays for each document, dropped documents included.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Of equal texts the
    row with the longest original stays, then the one with the smallest id.
    """
    rows = identities(docs, id_col, text_col, block_chars, content_hash)
    groups = (rows.groupBy("level", "name")
              .agg(F.count("*").alias("size"),
                   F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id", "row")).alias("best"))
              .where("size > 1")
              .select("level", "name", "size", F.col("best.id").alias("best_id"),
                      F.col("best.row").alias("best_row")))
    alone = F.col("size").isNull()
    return rows.join(groups, ["level", "name"], "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best_row"))).alias("kept"),
        F.col("sha256").alias("text_sha256"))
