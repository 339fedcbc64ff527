"""Mixing sources to target weights.

Every source gets a share of the words by its weight. A source can't be repeated more than ``epochs``
times, so it stops there, and what it leaves is shared again among the others by weight, until no
source is above its limit.

A source's target is then taken in whole repetitions of all its documents and one further repetition in
part: documents in a random order given by the seed, until the words suffice. The last of them is cut,
so a source's words equal its target, rounded. The same rows and seed give the same mix.

Null texts have no words; a null source is a source of its own. Of rows that repeat exactly, any may be
the ones taken once more. An empty table gives an empty mix. Other columns are not carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starload.llm.rows import row_key
from starload.session import materialize

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# The place where a source suffices is looked for by the first bits of the random order, then by the next.
STEP_BITS, STEPS = 8, 3

# Sources are broadcast up to this number, and joined by shuffle beyond it.
BROADCAST_MAX_SOURCES = 1_000_000


def _by_source(rows: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """Join by source, null included."""
    sources = sources.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(sources) if few else sources,
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def fill(sources: DataFrame, words: int, epochs: int) -> DataFrame:
    """Add ``target`` to ``source, size, weight``: its share of ``words``, at most ``epochs`` sizes.

    Targets sum to ``words``, unless all sources together can't give as many.
    """
    limit = F.col("size") * epochs
    # Sources reach their limits in the order of limit to weight, so one number tells who is there.
    level, full = 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * level
        found = sources.agg(
            F.count_if(is_full).alias("full"), F.sum(F.when(is_full, limit)).alias("given"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if found["full"] == full or not found["weight"]:
            break
        full, level = found["full"], (words - (found["given"] or 0)) / found["weight"]
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def _stretch(step: int) -> Column:
    return F.shiftrightunsigned("order", 64 - STEP_BITS * step)


def _last_stretches(rows: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """Where each source's further repetition ends: ``source, stretch``, and ``left`` to take there."""
    before = Window.partitionBy("source").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    found = sources.where("further > 0").select("source", F.lit(0).cast("long").alias("stretch"),
                                                F.col("further").alias("left"))
    for step in range(1, STEPS + 1):
        inside = _by_source(rows, found, few)
        if step > 1:
            inside = inside.where(_stretch(step - 1) == F.col("stretch"))
        found = (inside.groupBy("source", "left", _stretch(step).alias("next"))
                 .agg(F.sum("size").alias("size"))
                 .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
                 .where("before < left and left <= before + size")
                 .select("source", F.col("next").alias("stretch"),
                         (F.col("left") - F.col("before")).alias("left")))
    return found


def mix(docs: DataFrame, weights: DataFrame, epochs: int = 3, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What a mix as large as ``docs`` takes of each document.

    ``weights`` has ``source, weight``, each source once; sources that it lacks are not taken. Columns:
    ``row``, a struct with the document's ``id`` and ``text_hash``; ``source``; ``size`` in words;
    ``source_size`` and ``target`` of its source; ``copies``, how often it is taken whole; and ``part``,
    the number of first words taken once more.
    """
    rows = materialize(docs.select(
        row_key(id_col, text_col).alias("row"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("order")), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = materialize(
        sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "size", F.coalesce("weight", F.lit(0)).alias("weight")), "source-sizes")
    known, words = sources.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    few = known <= BROADCAST_MAX_SOURCES
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = (fill(sources, words, epochs)
               .select("source", F.col("size").alias("source_size"), "target")
               .withColumn("whole", whole)
               .withColumn("further", F.round("target").cast("long")
                           - F.col("whole") * F.col("source_size")))
    last = materialize(_last_stretches(rows, sources, few), "last-stretches")
    last = last.select(F.col("source").alias("_source"), "stretch", "left")
    sources = sources.join(F.broadcast(last) if few else last,
                           F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    taken = _by_source(rows, sources, few)
    at_end = F.coalesce(_stretch(STEPS) == F.col("stretch"), F.lit(False))
    # Only the few documents of a source's last stretch are put in order.
    upto = Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    ended = taken.where(at_end).withColumn(
        "part", F.greatest(F.lit(0), F.least("size", F.col("left") - F.sum("size").over(upto)
                                             + F.col("size"))))
    others = taken.where(~at_end).withColumn(
        "part", F.when(_stretch(STEPS) < F.col("stretch"), F.col("size")).otherwise(0))
    is_whole = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    return ended.unionByName(others).select(
        "row", "source", "size", "source_size", "target",
        (F.col("whole") + is_whole.cast("long")).alias("copies"),
        F.when(is_whole, 0).otherwise(F.col("part")).cast("long").alias("part"))


def texts(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text"
          ) -> DataFrame:
    """The texts of a mix, one row for each repetition: ``id_col`` and ``text_col``.

    The words of a repetition in part are joined by single spaces.
    """
    taken = mixed.groupBy("row").agg(F.sum("copies").cast("int").alias("copies"),
                                     F.max("part").cast("int").alias("part"))
    once = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    found = once.dropDuplicates(["row"]).join(taken, "row")
    whole = found.where("copies > 0").select(
        "row", "text", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
    part = found.where("part > 0").select("row", F.array_join(F.slice(
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("part")), " ").alias("text"))
    return whole.unionByName(part).select(F.col("row.id").alias(id_col),
                                          F.col("text").alias(text_col))
