"""Corpus jobs: each takes a session and the folder of the input tables, and returns its result.

They run the operators of this package over the whole tables ``documents``, ``pages`` and
``benchmark`` with production settings. Tokenizer files are looked for in the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.llm import (alignment, bpe, decontaminate, divergence, exact, language, licenses, lines,
                          mixture, simhash, suffixes, warc)
from starload.operators.star import assign_keys
from starload.session import materialize, work_root

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
HELD_OUT_PART, PARTS = 1, 3
SHINGLE_WORDS = 3
MIN_LINE_DOCUMENTS = 10
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Weights of the sources in a mix, in the order of their names and then again from the first one.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_ranks(folder: str | None = None) -> bytes:
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements in every document."""
    return licenses.license_labels(read_table(spark, folder, "documents"))


def learn_languages(docs: DataFrame) -> language.Model:
    """A model of the documents with a known language that are not held out."""
    return language.train(docs.where(~is_held_out("doc_id")))


def is_held_out(id_col: str) -> Column:
    part = F.crc32(F.col(id_col).cast("string").cast("binary")) % PARTS
    return F.coalesce(part == HELD_OUT_PART, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs.select("doc_id", is_held_out("doc_id").alias("held_out"), "text"),
                             learn_languages(docs)).drop("text")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    ranks = tokenizer_ranks()
    coded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"),
                                    shingle_words=SHINGLE_WORDS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have, as counts and a digest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    bitmaps = lines.keep_bitmaps(docs, min_documents=MIN_LINE_DOCUMENTS, keep_first=False)
    return lines.apply_bitmaps(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of strings that occur twice, as counts and a digest."""
    docs = read_table(spark, folder, "documents")
    return suffixes.remove(docs, suffixes.repeats(docs)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents that are equal but for white space stays."""
    return exact.duplicates(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read them back: the type and payload of each record."""
    path = work_root(spark, "archives")
    warc.write_pages(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return (warc.read_archives(spark, path).where("problem is null")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", page("refers_to").alias("refers_to")))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places of benchmark items in documents, with their edits; clean documents have no rows."""
    found = decontaminate.leaks(read_table(spark, folder, "documents"),
                                read_table(spark, folder, "benchmark"))
    return found.select(F.col("row.id").alias("doc_id"), "item_id", "start", "end", "edits")


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return divergence.audit(read_table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of tokens that two tokenizers share in every document, and how usual their links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(tokenizers, PIECE_FILE), "rb") as file:
        pieces = file.read()
    aligned = alignment.align(read_table(spark, folder, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Numbers of links fit an int with these vocabularies, which halves the stored table.
    links = F.col("links").cast("array<int>").alias("links")
    aligned = materialize(aligned.select(
        "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_links"),
        digest.alias("groups_sha256"), links), "aligned")
    return alignment.rate_links(aligned, alignment.vocabulary_size(pieces)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        "groups_sha256")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights of all sources; the null source comes last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    named = assign_keys(sources.where("source is not null").withColumnRenamed("source", "member"), 0)
    last = sources.where("source is null").select("source", F.lit(named.count()).alias("skey"))
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return named.withColumnRenamed("member", "source").unionByName(last).select(
        "source", F.get(weights, (F.col("skey") % len(SOURCE_WEIGHTS)).cast("int")).alias("weight"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix that is as large as the corpus."""
    docs = read_table(spark, folder, "documents")
    return mixture.mix(docs, source_weights(docs)).select(
        F.col("row.id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))
