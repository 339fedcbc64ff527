"""How many videos were started, and how late starts arrived, over any range of days.

Raw rows are read once, by the load that brings them: it stores a small summary for each day that it
has starts of. A summary holds the number of starts, a HyperLogLog sketch of the videos and a
quantile sketch (KLL) of the insert delays. Sketches merge, so a range of days is answered from
summaries alone, however many starts it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import times
from starload.operators import wash
from starload.session import materialize, work_root
from starload.sources.tables import read_table
from starload.warehouse import Warehouse

SUMMARIES = "start_summaries"
#: Size of the sketches: standard error of 0.8 % for videos, rank error of about 0.2 % for delays.
VIDEO_SKETCH_BITS, DELAY_SKETCH_ITEMS = 14, 1_600
#: Highest bit of a day's number, for four-digit years.
NUMBER_BITS = 21
SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("starts", T.LongType()),
                        T.StructField("videos", T.BinaryType()),
                        T.StructField("delays", T.BinaryType())])


def summarize(washed: DataFrame, *keys: str) -> DataFrame:
    """Summaries of washed starts with ``create_time``, by ``keys`` and day of the event time."""
    delay = times.lag_seconds(F.col("create_time"), F.col("event_time"))
    return washed.groupBy(*keys, times.day_of(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("starts"),
        # The sketch passes over empty text, which is a video like any other here.
        F.hll_sketch_agg(F.concat(F.lit("="), "video"), VIDEO_SKETCH_BITS).alias("videos"),
        F.kll_sketch_agg_double(delay, DELAY_SKETCH_ITEMS).alias("delays"))


def store_summaries(raw: DataFrame, wh: Warehouse) -> None:
    """Store the summaries of each load in ``raw``; a load is all rows inserted on one date.

    All loads are summarised in one pass. A load that is stored again replaces its summaries.
    """
    loads = wash.wash_with_time(raw, keep=("create_time",)).withColumn(
        "load_id", times.day_of(F.col("create_time")).cast("string"))
    (summarize(loads, "load_id").repartition("load_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(wh.path(SUMMARIES)))


def _merged() -> list[Column]:
    return [F.sum("starts").alias("starts"), F.hll_union_agg("videos").alias("videos"),
            F.kll_merge_agg_double("delays").alias("delays")]


def _ranges(days: DataFrame) -> DataFrame:
    """Each range between two days, with the highest bit in which their numbers differ."""
    first = (days.agg(F.collect_set("number").alias("days"))
             .select("days", F.explode("days").alias("first")))
    both = first.select("first", F.explode(F.filter("days", lambda day: day >= F.col("first")))
                        .alias("last"))
    return both.withColumn("bit", F.length(F.bin(F.col("first").bitwiseXOR(F.col("last")))) - 1)


def _block_ends(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Merged days from ``end`` to the border of its block at which ranges cross into the next."""
    ends = (ranges.select("bit", F.col("first").alias("end"))
            .union(ranges.select("bit", "last")).distinct()
            .withColumn("block", F.expr("shiftright(end, bit)")))
    bits = F.explode(F.sequence(F.lit(0), F.lit(NUMBER_BITS))).alias("bit")
    members = days.select("number", bits).withColumn("block", F.expr("shiftright(number, bit)"))
    in_first_block = F.col("block") % 2 == 0
    inner = F.when(in_first_block, F.col("number") >= F.col("end")).otherwise(
        F.col("number") <= F.col("end"))
    return (ends.join(members, ["bit", "block"]).where(inner).join(days, "number")
            .groupBy("bit", "end").agg(*_merged()))


def reach_by_range(summaries: DataFrame) -> DataFrame:
    """Starts, distinct videos and delay quantiles of every range between two days with starts.

    Days are numbered. Two days of a range first differ in one bit of their numbers, so they lie in
    neighbouring blocks of days, and the range is the end of one block and the beginning of the next.
    These parts are merged once and shared by all ranges, each of which then merges only two.
    Delays are null for a range in which no start has an insert time.
    """
    days = materialize(summaries.groupBy("day").agg(*_merged())
                       .withColumn("number", F.datediff("day", F.lit("0000-01-01"))), "days")
    ranges = materialize(_ranges(days), "day-ranges")
    ends = materialize(_block_ends(days, ranges), "block-ends")

    def part(name: str) -> DataFrame:
        return ends.select("bit", F.col("end").alias(name), F.struct(
            "starts", "videos", "delays").alias(f"{name}_part"))

    one_day = F.col("first") == F.col("last")

    def both(name: str, merge) -> Column:
        left, right = F.col(f"first_part.{name}"), F.col(f"last_part.{name}")
        return F.when(one_day, left).otherwise(merge(left, right)).alias(name)

    merged = ranges.join(part("first"), ["bit", "first"]).join(part("last"), ["bit", "last"]).select(
        "first", "last", both("starts", lambda left, right: left + right),
        both("videos", F.hll_union), both("delays", F.kll_sketch_merge_double))

    def delay(rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("delays") > 0,
                      F.kll_sketch_get_quantile_double("delays", F.lit(rank)))

    return merged.select(
        F.date_add(F.lit("0000-01-01").cast("date"), F.col("first")).alias("first_day"),
        F.date_add(F.lit("0000-01-01").cast("date"), F.col("last")).alias("last_day"), "starts",
        F.hll_sketch_estimate("videos").cast("double").alias("videos_estimate"),
        delay(0.5).alias("p50_s"), delay(0.9).alias("p90_s"), delay(0.99).alias("p99_s"))


def video_reach_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summaries of every load of the operational rows, and answer all ranges from them."""
    wh = Warehouse(spark, work_root(spark, "video-reach"))
    store_summaries(read_table(spark, folder, "video_init"), wh)
    return reach_by_range(wh.read(SUMMARIES, SUMMARY_SCHEMA))
