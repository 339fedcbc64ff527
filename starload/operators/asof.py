"""As-of lookup: for each event, the history entry in force at the event's time.

Spark has no as-of join. Here it is two equi-joins on the calendar day: entries of the event's
own day that are at or before it, and, for the earlier days, a carry-forward table with one row
per distinct day (built by a window over days, which are few). No cross join, and neither side
is assumed small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version_at(events: DataFrame, at: str, history: DataFrame, saved_at: str = "saved_at",
                      version: str = "version") -> DataFrame:
    """``events`` plus ``version``: the highest history version saved at or before ``at``.

    ``events`` needs a unique ``batch_id``-like key in its other columns; null when nothing was
    saved before the event.
    """
    h = history.select(F.col(version).alias("_v"), F.col(saved_at).alias("_saved"),
                       F.to_date(F.col(saved_at)).alias("_day"))
    e = events.withColumn("_day", F.to_date(F.col(at)))
    same_day = (e.join(h, on="_day")
                .where(F.col("_saved") <= F.col(at))
                .groupBy(*[c for c in events.columns]).agg(F.max("_v").alias("_same")))
    per_day = h.groupBy("_day").agg(F.max("_v").alias("_v"))
    days = e.select("_day").distinct().withColumn("_v", F.lit(None).cast(per_day.schema["_v"]
                                                                          .dataType))
    timeline = per_day.unionByName(days)
    before = Window.orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    carry = (timeline.select("_day", F.max("_v").over(before).alias("_earlier"))
             .groupBy("_day").agg(F.max("_earlier").alias("_earlier")))
    out = (e.join(carry, on="_day", how="left")
           .join(same_day, on=list(events.columns), how="left"))
    return out.select(*events.columns,
                      F.greatest(F.col("_same"), F.col("_earlier")).alias(version))


def rows_upto(points: DataFrame, at: str, rows: DataFrame, column: str) -> DataFrame:
    """How many ``rows`` have ``column`` at or before each distinct time of ``points``: ``at, upto``.

    Rows are counted per time first and summed within their day; whole days before are added. The
    count between two times is then a difference, without pairing rows and points.
    """
    counted = rows.groupBy(F.col(column).alias(at)).agg(F.count(F.lit(1)).alias("_n"))
    asked = points.where(F.col(at).isNotNull()).select(at).distinct()
    line = (counted.withColumn("_asked", F.lit(False))
            .unionByName(asked.select(at, F.lit(0).cast("long").alias("_n"),
                                      F.lit(True).alias("_asked")))
            .groupBy(at, F.to_date(at).alias("_day"))
            .agg(F.sum("_n").alias("_n"), F.max("_asked").alias("_asked")))
    earlier = line.groupBy("_day").agg(F.sum("_n").alias("_n")).select("_day", F.coalesce(
        F.sum("_n").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_earlier"))
    in_day = F.sum("_n").over(Window.partitionBy("_day").orderBy(at))
    return (line.withColumn("_in_day", in_day).where("_asked").join(earlier, "_day")
            .select(at, (F.col("_in_day") + F.col("_earlier")).alias("upto")))
