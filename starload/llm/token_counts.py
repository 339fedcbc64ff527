"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch brings documents as they are now: new ones, ones with another count, source or language, and
deleted ones (no count). Against the last state of each document it becomes additions and
subtractions, summed for each total before they are stored; totals are the sums of all finished
batches. A batch that finished is never applied again, one that broke off is written anew.

A document is known by its id and tokenizer. Of rows with the same id in a batch, the one with the
most tokens counts. Rows without an id are added and can't be revised or deleted later. Null sources
and languages have totals of their own. Null texts have no tokens but are documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.bpe import WordCoder
from starload.llm.rows import slices
from starload.session import materialize
from starload.warehouse import Warehouse

ship_by_value(__name__)

DOCUMENTS, CHANGES = "token_documents", "token_changes"
TOTAL = ["source", "lang", "tokenizer"]
_NAMES = [T.StructField(name, T.StringType()) for name in TOTAL]
_DOCUMENT_SCHEMA = T.StructType([T.StructField("id", T.StringType()), *_NAMES,
                                 T.StructField("tokens", T.LongType()),
                                 T.StructField("batch", T.LongType())])
_CHANGE_SCHEMA = T.StructType([*_NAMES, T.StructField("documents", T.LongType()),
                               T.StructField("tokens", T.LongType())])


def count_tokens(docs: DataFrame, ranks: bytes, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source",
                 language_col: str = "lang") -> DataFrame:
    """Each document as ``commit`` takes it: ``id, source, lang, tokenizer, tokens``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(ranks)
        for batch in slices(batches, "text"):
            counts = [len(coder.ids(text)) // 4 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())],
                                             names=["id", "source", "lang", "tokens"])

    counted = docs.select(
        F.col(id_col).cast("string").alias("id"), F.col(source_col).cast("string").alias("source"),
        F.col(language_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).mapInArrow(rows, "id string, source string, lang string, tokens long")
    return counted.select("id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens")


def deleted(docs: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """Deletions of documents, as ``commit`` takes them."""
    nothing = F.lit(None).cast("string")
    return docs.select(F.col(id_col).cast("string").alias("id"), nothing.alias("source"),
                       nothing.alias("lang"), F.lit(tokenizer).alias("tokenizer"),
                       F.lit(None).cast("long").alias("tokens"))


def _latest(rows: DataFrame, *order: str) -> DataFrame:
    state = F.struct(*order, "source", "lang")
    return rows.groupBy("id", "tokenizer").agg(F.max(state).alias("state")).select(
        "id", "tokenizer", "state.source", "state.lang", "state.tokens")


def commit(warehouse: Warehouse, batch_id: str, documents: DataFrame) -> bool:
    """Apply a batch of documents; returns False, and does nothing, if it was applied before."""
    if warehouse.finished(batch_id):
        return False
    finished = warehouse.finished_loads().select("load_id")
    number = finished.count()
    documents = materialize(documents, "token-batch")  # counting is dear, and two parts are read
    known = documents.where("id is not null")
    batch = _latest(known, "tokens").withColumn("batch", F.lit(number).cast("long"))
    warehouse.write_partition(
        batch.unionByName(documents.where("id is null and tokens is not null")
                          .withColumn("batch", F.lit(number).cast("long")))
        .select(*_DOCUMENT_SCHEMA.names), DOCUMENTS, batch_id)
    stored = warehouse.read(DOCUMENTS, _DOCUMENT_SCHEMA)
    new = stored.where(F.col("load_id") == batch_id).drop("load_id")
    before = _latest(stored.where("id is not null").join(F.broadcast(finished), "load_id", "left_semi")
                     .join(new.where("id is not null").select("id", "tokenizer"),
                           ["id", "tokenizer"], "left_semi"), "batch", "tokens")
    signed = new.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1)), allowMissingColumns=True).where("tokens is not null")
    warehouse.write_partition(
        signed.groupBy(*TOTAL).agg(F.sum("sign").alias("documents"),
                                   F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        .where("documents != 0 or tokens != 0"), CHANGES, batch_id)
    warehouse.finish(batch_id)
    return True


def totals(warehouse: Warehouse) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer after all finished batches."""
    changes = warehouse.read(CHANGES, _CHANGE_SCHEMA)
    finished = warehouse.finished_loads().select("load_id")
    return (changes.join(finished, "load_id", "left_semi").groupBy(*TOTAL)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0"))
