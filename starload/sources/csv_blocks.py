"""Staged CSV files of any size, read in blocks by many tasks.

Spark cuts a text file into blocks of whole lines. Whether a line starts inside a quoted field depends on
every line before it, but a line can only do one of four things to that state: leave it, turn it round,
or end inside or outside whatever it was. So each block is first reduced to what it does to either
state, a running composition over the few blocks gives the state that each one starts in, and then all
blocks are cut into records independently. Records have the dialect and verdicts of ``csv_text``, which
reads a whole file as one value and suits small files.

A record that a missing quote extends over the rest of its file is bad, whatever follows. Of lines that
continue a record, only the first ``MAX_CONTINUED`` of each block are kept; no good record has as many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas
from starload.sources import csv_text

#: A quote may be doubled, so a good record has fewer characters than this.
MAX_CONTINUED = 2 * sum(schemas.RAW_LIMITS[name] for name in csv_text.RAW_COLUMNS) + 10
_BLOCK = ("file_name", "block")


def _reader(spark: SparkSession, pattern: str | None):
    reader = spark.read.option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", pattern) if pattern else reader


def read_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Lines as ``file_name, block, line, text``; ``line`` gives their order inside a block."""
    return _reader(spark, pattern).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))


def _with_effects(lines: DataFrame) -> DataFrame:
    """Add whether a line ends inside quotes (1) after it started outside (``out``) or inside (``into``)."""
    def ends_inside(text: Column) -> Column:
        return text.rlike(csv_text.UNCLOSED_RE).cast("int")

    plain = ~F.contains("text", F.lit('"'))
    return lines.select(
        "*", F.when(plain, 0).otherwise(ends_inside(F.col("text"))).alias("out"),
        F.when(plain, 1).otherwise(ends_inside(F.concat(F.lit('"'), "text"))).alias("into"))


def _composed(rows: DataFrame, part: tuple[str, ...], order: str) -> DataFrame:
    """Compose the effects of the rows before each row, for ``_state``."""
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("out") > F.col("into")).cast("int")
    settled = F.when(F.col("out") == F.col("into"), (F.col("out") + F.col("turned")) % 2)
    return (rows.withColumn("turned", F.sum(turns).over(upto))
            .withColumn("settled", F.last(settled, ignorenulls=True).over(before))
            .withColumn("turned", F.col("turned") - turns))


def _state(first: Column) -> Column:
    """Whether a row starts inside quotes (1), when its part starts in state ``first``."""
    return (F.coalesce("settled", first) + F.col("turned")) % 2


def _after(state: Column) -> Column:
    return F.when(state == 0, F.col("out")).otherwise(F.col("into"))


def _lines_in_order(lines: DataFrame) -> DataFrame:
    """Lines with their ``place`` in the block and composed effects; a header line has none."""
    place = F.row_number().over(Window.partitionBy(*_BLOCK).orderBy("line"))
    numbered = lines.withColumn("place", place).withColumn(
        "header", (F.col("block") == 0) & (F.col("place") == 1))
    return _composed(numbered.withColumns({
        "out": F.when(F.col("header"), 0).otherwise(F.col("out")),
        "into": F.when(F.col("header"), 0).otherwise(F.col("into"))}), _BLOCK, "line")


def _block_starts(effects: DataFrame) -> DataFrame:
    """For each block, the state it starts in and the number of records that start before it."""
    outside, inside = _state(F.lit(0)), _state(F.lit(1))
    is_record = ~F.col("header")
    blocks = _lines_in_order(effects.drop("text")).groupBy(*_BLOCK).agg(
        F.max_by(_after(outside), "line").alias("out"), F.max_by(_after(inside), "line").alias("into"),
        F.count_if(is_record & (outside == 0)).alias("if_outside"),
        F.count_if(is_record & (inside == 0)).alias("if_inside"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    started = F.when(F.col("first_state") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    return (_composed(blocks, ("file_name",), "block").withColumn("first_state", _state(F.lit(0)))
            .select(*_BLOCK, "first_state",
                    F.coalesce(F.sum(started).over(earlier), F.lit(0)).alias("records_before")))


def records(lines: DataFrame) -> DataFrame:
    """Data records of every file as ``file_name, record_no, text``; ``record_no`` counts from 1."""
    effects = _with_effects(lines)
    upto = Window.partitionBy(*_BLOCK).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.col("state") == 0
    found = (_lines_in_order(effects).join(_block_starts(effects), list(_BLOCK))
             .withColumn("state", _state(F.col("first_state"))).where("not header")
             .select(*_BLOCK, "line", "text", "state", _after(F.col("state")).alias("next_state"),
                     (F.col("records_before") + F.count_if(starts).over(upto)).alias("record_no"),
                     (F.col("place") - F.coalesce(F.last(F.when(starts, F.col("place")), ignorenulls=True)
                                                  .over(upto), F.lit(0))).alias("continued")))
    whole = starts & (F.col("next_state") == 0)  # most records are one line and are not shuffled again
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    joined = (found.where(~whole & (F.col("continued") <= MAX_CONTINUED))
              .groupBy("file_name", "record_no").agg(parts.alias("parts"))
              .select("file_name", "record_no", F.array_join("parts.text", "\n").alias("text")))
    return found.where(whole).select("file_name", "record_no", "text").unionByName(joined)


def _parsed(spark: SparkSession, path: str, pattern: str | None,
            null_tokens: tuple[str, ...]) -> DataFrame:
    rec = F.get(csv_text.parse_texts(F.array("text"), null_tokens), 0)
    return records(read_lines(spark, path, pattern)).select("file_name", "record_no", rec.alias("rec"))


def file_verdicts(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per file: ``file_name, loaded, records`` (records null for a skipped file)."""
    files = _reader(spark, pattern).format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("file_name"))
    counts = _parsed(spark, path, pattern, csv_text.DEFAULT_NULL_TOKENS).groupBy("file_name").agg(
        F.count("*").alias("n"), F.count_if(csv_text.strict_bad(F.col("rec"))).alias("bad"))
    good = F.coalesce("bad", F.lit(0)) == 0
    return files.join(counts, "file_name", "left").select(
        "file_name", good.alias("loaded"), F.when(good, F.coalesce("n", F.lit(0))).alias("records"))


def good_records(spark: SparkSession, path: str, pattern: str | None = None,
                 null_tokens: tuple[str, ...] = csv_text.DEFAULT_NULL_TOKENS) -> DataFrame:
    """Rows of every good file: ``file_name, record_no, datetime, videotitle, events``."""
    parsed = _parsed(spark, path, pattern, null_tokens)
    bad = parsed.where(csv_text.strict_bad(F.col("rec"))).select("file_name").distinct()
    return parsed.join(bad, "file_name", "left_anti").select(
        "file_name", "record_no",
        *(F.get("rec.values", F.lit(n)).alias(name) for n, name in enumerate(csv_text.RAW_COLUMNS)))


def judge_records(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Every record judged by itself, as ``csv_text.judge_records`` does."""
    return csv_text.judged(_parsed(spark, path, pattern, csv_text.DEFAULT_NULL_TOKENS))
