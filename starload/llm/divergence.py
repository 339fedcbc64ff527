"""How far the sources of a language differ in their words.

Documents become exact sparse vectors of term counts over the terms that enough documents of their
language have. The vectors of each language and source are summed, and their smoothed shares compared,
source with source and source with language. As most terms are missing from most sources, a pair of
sources is evaluated on the terms that one of them has; those that both lack all add the same.

Shares are whole numbers per ``SCALE``: 1 + floor(SCALE * (count + 1) / (total + number of terms)). The
divergence of a share p from a share q is floor((p - q)^2 / q).

Null texts, languages and sources count as empty ones. A language or source without terms has its rows
too. Repeated rows count each time. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from starload._shipping import ship_by_value
from starload.llm.rows import slices
from starload.session import materialize

ship_by_value(__name__)

SCALE = 1_000_000_000
MAX_INT = 2**31 - 1
SORTED_BYTES = 32_000_000


def _folded_bytes() -> np.ndarray:
    """What each byte of a text becomes in a term; zero for those that end one."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    for letter in range(ord("a"), ord("z") + 1):
        table[[letter, letter - 32]] = letter
    return table


FOLDED = _folded_bytes()


def cut_terms(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of some texts, one after another, and how many of them each text has.

    Terms are runs of letters from A to Z, lower-cased, and characters beyond ASCII. Their bytes are
    found in one pass over the texts' buffer.
    """
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    text = np.frombuffer(data or b"", np.uint8)[borders[0]:borders[-1]]
    borders = borders - borders[0]
    folded = FOLDED[text]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = borders[:-1][borders[:-1] < len(text)]
    begins[first] = inside[first]  # also where the text before ends in a term
    starts = np.flatnonzero(begins)
    places = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places),
                                        pa.py_buffer(folded[inside]))
    return terms, np.diff(np.searchsorted(starts, borders))


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Documents with the same ``keys``, as many together as a batch has, in bounded slices."""
    for batch in slices(batches, "text", SORTED_BYTES):
        batch = batch.sort_by([(key, "ascending") for key in keys])
        changes = np.zeros(max(0, batch.num_rows - 1), bool)
        for key in keys:
            column = batch.column(key)
            changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        borders = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        yield from slices((batch.slice(start, end - start) for start, end in pairwise(borders)), "text")


def _documents_with_terms(docs: DataFrame) -> DataFrame:
    """How many documents of a language have a term: ``lang, term, documents``, to be summed."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "lang"):
            terms, counts = cut_terms(run.column("text").cast(pa.string()))
            if len(terms):
                coded = terms.dictionary_encode()
                size = len(coded.dictionary)
                places = np.repeat(np.arange(len(counts)) * size, counts) + coded.indices.to_numpy()
                places.sort()
                once = places[np.append(True, places[1:] != places[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(run.column("lang")[0], size), coded.dictionary,
                     pa.array(np.bincount(once % size, minlength=size))],
                    names=["lang", "term", "documents"])

    return docs.select("text", "lang").mapInArrow(rows, "lang string, term string, documents long")


def _terms_of_sources(docs: DataFrame) -> DataFrame:
    """All terms of all documents: ``lang, source, copies, terms``.

    Only sums over sources are needed, so documents of a source are counted together. A count is divided
    into powers of two, and each list has the terms with that many ``copies`` once: a term that occurs
    five times is in the lists for 4 and 1.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "lang", "source"):
            terms, _ = cut_terms(run.column("text").cast(pa.string()))
            if len(terms):
                coded = terms.dictionary_encode()
                counts = np.bincount(coded.indices.to_numpy())
                copies = 1 << np.arange(int(counts.max()).bit_length())
                parts = [np.flatnonzero(counts & power) for power in copies]
                borders = np.cumsum([0, *map(len, parts)])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.repeat(run.column(key)[0], len(parts)) for key in ("lang", "source")),
                     pa.array(copies), pa.ListArray.from_arrays(
                         pa.array(borders, pa.int32()), coded.dictionary.take(pa.array(np.concatenate(parts))))],
                    names=["lang", "source", "copies", "terms"])

    return docs.select("text", "lang", "source").mapInArrow(
        rows, "lang string, source string, copies long, terms array<string>")


def term_counts(docs: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts of terms by group, and the terms of each language.

    ``docs`` has ``text, lang, source``, none of them null. Returns ``lang, source, term, count`` with
    counts above 0, and ``lang, term`` with every term that ``min_documents`` documents of the language have.
    """
    frequent = materialize(
        _documents_with_terms(docs).groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents).select("lang", "term", F.array("term").alias("terms")),
        "frequent-terms")
    # One vectorizer for the terms of all languages. Its vocabulary can't be empty, so it gets an entry
    # that no document has.
    entry = docs.sparkSession.range(1).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=MAX_INT).fit(
        frequent.select("terms").unionByName(entry))
    vector = F.unwrap_udt("vector")
    vocabulary = materialize(model.transform(frequent).select(
        "lang", "term", vector["indices"][0].alias("index")), "vocabulary")
    sums = (model.transform(_terms_of_sources(docs))
            .select("lang", "source", "copies", F.explode(vector["indices"]).alias("index"))
            .groupBy("lang", "source", "index").agg(F.sum("copies").alias("count")))
    # Leaves out terms that only other languages have often enough.
    return (sums.join(vocabulary, ["lang", "index"]).select("lang", "source", "term", "count"),
            vocabulary.select("lang", "term"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, exact also for counts that overflow when scaled."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.when(terms > 0, 1 + F.call_function("div", scaled, (total + terms).cast("decimal(19,0)")))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each group from each other one of its language: ``lang, source, item, value``."""
    one = groups.select("lang", "source", "none", "known", "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"),
                          F.col("known").alias("item_known"))
    both = one.join(other, "lang").where("source != item")
    none, item_none = F.col("none"), F.col("item_none")
    lacking = both.select("lang", "source", "item", F.coalesce(
        _divergence(none, item_none) * (F.col("terms") - F.col("known") - F.col("item_known")),
        F.lit(0)).alias("value"))
    # Terms of one side, as if the other had none of them. Equal counts have equal shares.
    equal = counts.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    of_one = equal.join(other, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("n") * _divergence(F.col("share"), item_none)).alias("value"))
    of_other = equal.withColumnRenamed("source", "item").join(one, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("n") * _divergence(none, F.col("share"))).alias("value"))
    # For terms of both sides, put that right.
    p, q = F.col("share"), F.col("item_share")
    shared = counts.select("lang", "term", "source", "share", "none").join(
        counts.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("item_share"),
                      F.col("none").alias("item_none")), ["lang", "term"]
    ).where("source != item").select("lang", "source", "item", (
        _divergence(p, q) - _divergence(p, item_none) - _divergence(none, q)
        + _divergence(none, item_none)).alias("value"))
    parts = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             for part in (of_one, of_other, shared)]
    total = lacking
    for part in parts:
        total = total.unionByName(part)
    return total.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, min_documents: int = 3, top_terms: int = 200, text_col: str = "text",
          language_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rank what sets each source of a language apart.

    Columns ``lang, source, part, item, value, rank``. In part ``pair``, items are the other sources of the
    language, and the value is the divergence from them over all terms. In part ``term``, items are the
    ``top_terms`` terms that the source has more often than the language, by their divergence from it.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    docs = docs.select(text(text_col).alias("text"), text(language_col).alias("lang"),
                       text(source_col).alias("source"))
    counts, vocabulary = term_counts(docs, min_documents)
    counts = materialize(counts, "term-counts")
    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"),
                                                F.count("*").alias("known"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
        .join(terms, "lang", "left").na.fill(0)
        .withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))), "source-groups")
    shares = counts.join(groups.drop("known"), ["lang", "source"]).withColumn(
        "share", _share(F.col("count"), F.col("total"), F.col("terms")))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    whole = (counts.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(totals, "lang")
             .select("lang", "term", _share(F.col("count"), F.col("total"), F.col("terms")).alias("of_lang")))
    apart = shares.join(whole, ["lang", "term"]).where("share > of_lang").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _divergence(F.col("share"), F.col("of_lang")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = _pairs(shares, groups).withColumn("rank", F.row_number().over(order))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                        "rank").unionByName(top)
