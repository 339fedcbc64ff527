"""A pipeline that cleans a corpus and counts its tokens, stage after stage.

Each stage takes a session, the documents that the stage before kept, and the folder of the input
tables. What it returns is written as Parquet and read again for the next stage, so a stage never
repeats the work of those before. All but the last return the columns of the documents.

Null and repeated ids and extra columns are allowed: rows are told apart by id and text. Rows that
repeat exactly stay together until the near-duplicate stage keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.llm import bpe, decontaminate, jobs, language, lines, simhash
from starload.llm.rows import row_key
from starload.session import materialize


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: those without a text or without a letter."""
    model = jobs.learn_languages(docs)
    texts = docs.select(F.col("text").alias("text"), F.struct(*docs.columns).alias("doc"))
    return (language.identify(texts, model).where(F.col("lang_pred") != language.UNKNOWN)
            .select("doc.*"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep only the first occurrence of lines that ten or more documents have.

    Documents of which nothing is left are dropped: all they said stands in others.
    """
    bitmaps = lines.keep_bitmaps(docs, min_documents=jobs.MIN_LINE_DOCUMENTS)
    kept = lines.apply_bitmaps(docs, bitmaps).where("n_dropped = 0 or trim(text) != ''")
    return kept.select(*[F.length("text").cast(docs.schema[name].dataType).alias(name)
                         if name == "n_chars" else F.col(name) for name in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    keyed = docs.select(row_key("doc_id", "text").alias("row"), "text")
    groups = simhash.near_duplicates(keyed, "row", "text", jobs.SHINGLE_WORDS)
    first = groups.select(F.col("component_id").alias("row")).distinct()
    kept = docs.withColumn("__row", row_key("doc_id", "text")).join(
        first.withColumnRenamed("row", "__row"), "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.leaks(docs, jobs.read_table(spark, folder, "benchmark"))
    leaking = materialize(found.select(F.col("row").alias("__row")).distinct(), "leaking-documents")
    return (docs.withColumn("__row", row_key("doc_id", "text"))
            .join(leaking, "__row", "left_anti").drop("__row"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, jobs.tokenizer_ranks())


STAGES = [
    ("language ID", drop_unknown_languages),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = jobs.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
