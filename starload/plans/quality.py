"""Data-quality reports for the people running the feeds and the star.

- ``skipped_file_report``: which staged files were skipped whole, and why (the first bad record
  of a CSV file and the broken rule; JSON files that do not parse).
- ``star_integrity_report``: the star's laws checked on a full load of the operational rows:
  fact rows equal washed starts, keys and members correspond one to one, no fact key is
  missing from its dimension.
- ``repeated_json_documents``: documents whose exact text arrived more than once across
  delivered files, with the first and last file, to spot redelivered records.
- ``minute_gaps_per_day``: runs of minutes without any video start inside the range of event
  times, per day, to tell quiet periods from feed outages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas
from starload.functions import times
from starload.operators import wash
from starload.plans import star_jobs, star_load
from starload.session import work_root
from starload.sources import csv_text, json_text
from starload.sources.tables import read_table
from starload.warehouse import Warehouse, empty_frame


def _reason(record: Column) -> Column:
    values = record["values"]
    limits = [F.coalesce(F.length(F.get(values, i)) > n, F.lit(False))
              for i, n in enumerate(schemas.RAW_LIMITS[c] for c in csv_text.RAW_COLUMNS)]
    return (F.when(F.size(values) != 3, F.lit("field_count"))
            .when(record["malformed"], F.lit("quoting"))
            .when(limits[0] | limits[1] | limits[2], F.lit("too_long")))


def csv_skips(files: DataFrame) -> DataFrame:
    """Skipped CSV files with the 1-based number of their first bad record and its rule."""
    judged = csv_text.with_records(files).where(~F.col("loaded"))
    flagged = F.filter(F.transform("records", lambda r, i: F.struct(
        (i + 1).cast("long").alias("record_no"), _reason(r).alias("reason"))),
        lambda x: x["reason"].isNotNull())
    first = F.get(flagged, 0)
    return judged.select(F.lit("csv").alias("feed"), "file_name", "arrived_at",
                         first["record_no"].alias("first_bad_record"),
                         first["reason"].alias("reason"))


def json_skips(files: DataFrame) -> DataFrame:
    """Skipped JSON files (some part does not parse)."""
    judged = json_text.with_documents(files).where(~F.col("loaded"))
    return judged.select(F.lit("json").alias("feed"), "file_name", "arrived_at",
                         F.lit(None).cast("long").alias("first_bad_record"),
                         F.lit("unparseable").alias("reason"))


def skipped_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files of both feeds that are skipped whole, with the reason."""
    return (csv_skips(read_table(spark, folder, "csv_files"))
            .unionByName(json_skips(read_table(spark, folder, "json_files"))))


def integrity_checks(wh: Warehouse, washed_rows: int) -> DataFrame:
    """The star's laws as rows ``check, value, ok`` (value 0 means the law holds)."""
    spark = wh.spark
    dims = star_load.read_dimensions(wh)
    fact = star_load.read_fact(wh)
    members_two_keys = (dims.groupBy("dimension", "member").agg(F.count_distinct("skey").alias("n"))
                        .where("n > 1").count())
    keys_two_members = (dims.groupBy("dimension", "skey").agg(F.count_distinct("member")
                                                              .alias("n"))
                        .where("n > 1").count())
    natural = ("minute_key", "platform", "site", "video")
    missing = star_load.fact_with_members(wh).agg(
        *[F.count_if(F.col(name).isNull()).alias(name) for name in natural]).first()
    rows = [("fact_rows_minus_washed_starts", fact.count() - washed_rows),
            ("members_with_two_keys", members_two_keys),
            ("keys_with_two_members", keys_two_members),
            ("fact_keys_missing_from_dimension", sum(missing))]
    return spark.createDataFrame(rows, "check string, value long").withColumn(
        "ok", F.col("value") == 0)


def star_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational rows into a fresh star and check its laws."""
    wh = Warehouse(spark, work_root(spark, "star_integrity_report"))
    raw = read_table(spark, folder, "video_init")
    star_load.load_star(raw, wh, "full-0001")
    return integrity_checks(wh, wash.wash(raw).count())


def integrity_per_load(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """The stored star against the rows it was loaded from, load by load.

    ``raw`` has the operational columns and ``load_id``. Starts and facts are counted per load and
    member combination, starts as positive and facts as negative numbers; what does not cancel out is
    lost or extra.
    """
    members = ["load_id", "minute_key", "platform", "site", "video"]
    starts = wash.wash_with_time(raw, keep=("load_id",)).withColumn(
        "minute_key", times.minute_key(F.col("event_time"))).select(*members, F.lit(1).alias("n"))
    facts = star_load.fact_with_members(wh, keep=("load_id",)).select(*members, F.lit(-1).alias("n"))
    left = F.sum("n")
    no_key = F.expr("minute_key is null or platform is null or site is null or video is null")
    compared = (starts.unionByName(facts).groupBy(*members)
                .agg(F.count_if(F.col("n") > 0).alias("starts"), left.alias("left"),
                     F.count_if((F.col("n") < 0) & no_key).alias("missing"))
                .groupBy("load_id").agg(
                    F.sum("starts").alias("starts"),
                    F.sum(F.greatest("left", F.lit(0))).alias("lost_starts"),
                    F.sum(F.greatest(-F.col("left"), F.lit(0))).alias("extra_facts"),
                    F.sum("missing").alias("missing_keys")))
    stored = star_load.read_fact(wh).groupBy("load_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    same = lambda column: F.count(F.lit(1)).over(Window.partitionBy("dimension", column))
    inserted = (star_load.read_dimensions(wh)
                .withColumn("repeated", (same("member") > 1) | (same("skey") > 1))
                .groupBy("load_id").agg(F.count(F.lit(1)).alias("new_members"),
                                        F.count_if("repeated").alias("repeated_members")))
    counts = ("starts", "fact_rows", "lost_starts", "extra_facts", "missing_keys", "new_members",
              "repeated_members")
    return (raw.select("load_id").distinct().join(compared, "load_id", "left")
            .join(stored, "load_id", "left").join(inserted, "load_id", "left")
            .select("load_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


def star_integrity_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star one insert day at a time and check each load's rows as stored."""
    root = work_root(spark, "star_integrity_by_load")
    wh, rows = Warehouse(spark, f"{root}/warehouse"), star_jobs.split_by_day(spark, folder, root)
    star_jobs.load_days(rows, wh, star_jobs.days_of(rows))
    checks = integrity_per_load(wh, rows.withColumn("load_id", F.col("load_day").cast("string")))
    return checks.withColumn("load_id", F.to_date("load_id")).withColumnRenamed("load_id", "load_day")


def feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where every delivered record of both feeds ends up, file by file (nulls for skipped files)."""
    csv = csv_text.with_records(read_table(spark, folder, "csv_files")).select(
        "file_name", "loaded", F.explode_outer("records").alias("record"))
    values = F.col("record.values")
    csv = csv.select(F.lit("csv").alias("kind"), "file_name", "loaded",
                     F.col("record").isNotNull().alias("present"),
                     *[F.get(values, i).alias(c) for i, c in enumerate(csv_text.RAW_COLUMNS)])
    documents = json_text.with_documents(read_table(spark, folder, "json_files")).select(
        "file_name", "loaded", F.explode_outer("documents").alias("document"))
    json = json_text.project_raw(documents).select(
        F.lit("json").alias("kind"), "file_name", "loaded",
        F.col("document").isNotNull().alias("present"), *csv_text.RAW_COLUMNS)
    start = F.coalesce(wash.start_filter(F.col("events"), F.col("videotitle")), F.lit(False))
    fate = (F.when(~F.col("present"), None).when(json_text.over_limit(), "over_limit")
            .when(~start, "not_starts")
            .when(times.parse_event_time(F.col("datetime")).isNull(), "bad_time")
            .otherwise("fact_rows"))
    count = lambda found: F.when(F.col("loaded"), F.count_if(found))
    return (csv.unionByName(json).withColumn("fate", fate).groupBy("kind", "file_name", "loaded")
            .agg(count(F.col("present")).alias("records"),
                 *[count(F.col("fate") == name).alias(name)
                   for name in ("over_limit", "not_starts", "bad_time", "fact_rows")]))


def repeated_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose exact text was delivered more than once, with first and last delivery.

    A partially aggregated group by document text: a document repeated very often costs one row
    per map task before the shuffle.
    """
    docs = json_text.documents(read_table(spark, folder, "json_files"), keep=("arrived_at",))
    where = F.struct("arrived_at", "file_name", "doc_no")
    return (docs.groupBy("document")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(where).alias("first"),
                 F.max(where).alias("last"))
            .where(F.col("copies") > 1)
            .select("document", "copies", F.col("first.file_name").alias("first_file"),
                    F.col("first.doc_no").alias("first_doc_no"),
                    F.col("last.file_name").alias("last_file"),
                    F.col("last.doc_no").alias("last_doc_no")))


def minute_gaps(washed: DataFrame) -> DataFrame:
    """Runs of consecutive minutes with no start, between the first and last start's minute.

    Gaps are read off neighbouring minutes with starts: inside a day from the next such minute,
    between days from one row per day with its first and last minute. A gap crossing midnight is
    reported as one run per day. Output ``day, gap_start, gap_end, minutes``.
    """
    per_day = 1_440
    minute_of = (times.epoch_micros(F.col("datetime")) / F.lit(60_000_000)).cast("long")
    number = F.floor(F.col("m") / per_day)
    present = washed.select(minute_of.alias("m")).where("m is not null").distinct().withColumn(
        "number", number)
    inside = present.select("number", (F.col("m") + 1).alias("first"), (F.lead("m").over(
        Window.partitionBy("number").orderBy("m")) - 1).alias("last"))
    days = present.groupBy("number").agg(F.min("m").alias("low"), F.max("m").alias("high"))
    between = days.select((F.col("high") + 1).alias("first"), (F.lead("low").over(
        Window.orderBy("number")) - 1).alias("last")).where(F.col("first") <= F.col("last"))
    split = between.select("first", "last", F.explode(F.sequence(
        F.floor(F.col("first") / per_day), F.floor(F.col("last") / per_day))).alias("number"))
    split = split.select("number", F.greatest("first", F.col("number") * per_day).alias("first"),
                         F.least("last", F.col("number") * per_day + per_day - 1).alias("last"))
    as_time = lambda minute: F.timestamp_add("MINUTE", F.col(minute),
                                             F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return inside.unionByName(split).where(F.col("first") <= F.col("last")).select(
        F.to_date(as_time("first")).alias("day"), as_time("first").alias("gap_start"),
        as_time("last").alias("gap_end"), (F.col("last") - F.col("first") + 1).alias("minutes"))


def minute_gaps_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of minutes without video starts, per day, inside the range of event times."""
    return minute_gaps(wash.wash(read_table(spark, folder, "video_init")))
