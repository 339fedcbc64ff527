"""Star-schema operators: dimension members, surrogate keys, dimension loads and fact rows.

Dimensions are insert-only: a load adds the members it has not seen before and numbers them after
the dimension's current maximum key, in ascending code-point order of the natural value. Existing
members keep their keys. Members are matched on their natural value, so a minute seen in two
loads is one member. Fact rows replace natural values with keys; they are a bag, one per washed
start, never de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import times
from starload.session import materialize

# Natural-key expression of each dimension over washed rows (datetime, platform, site, video).
DIMENSION_ORDER = ("datetime", "platform", "site", "video")

# New members of a batch are numbered by a window per dimension only up to this many staged
# members (a checked bound on what one task sorts); larger batches use range partitioning.
SMALL_KEY_BATCH = 200_000

# Platform and site take their members from the fixed rule tables (five platforms, LIVE or the
# fallback), so these dimensions are broadcast whole.
TINY_DIMENSIONS = ("platform", "site")

# A dimension lookup (the members one batch uses) is broadcast only up to this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def member_column(dimension: str) -> Column:
    if dimension == "datetime":
        return times.minute_key(F.col("datetime"))
    return F.col(dimension)


def stage_dimension(washed: DataFrame, dimension: str) -> DataFrame:
    """Distinct members of one dimension in a batch of washed rows: column ``member``."""
    return washed.select(member_column(dimension).alias("member")).distinct()


def stage_members(washed: DataFrame) -> DataFrame:
    """Distinct ``(dimension, member)`` pairs of all four dimensions, in one shuffle.

    Each washed row contributes four pairs; the distinct aggregates partially before the
    shuffle, so a hot member costs one row per map task.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), member_column(d).alias("member"))
                      for d in DIMENSION_ORDER])
    return (washed.select(F.inline(pairs)).distinct())


def member_counts(members: DataFrame) -> dict[str, int]:
    """Number of members per dimension (at most four rows reach the driver)."""
    return {r["dimension"]: r["n"] for r in
            members.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}


def new_members(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Members of ``staged`` (column ``member``) that ``existing`` (column ``member``) lacks.

    An anti join on the natural value.
    """
    return staged.join(existing.select("member"), on="member", how="left_anti")


def assign_keys(members: DataFrame, start: Column | int = 1,
                group: str | None = None) -> DataFrame:
    """Number distinct ``member`` values ``start, start+1, ...`` in ascending code-point order.

    Keys are dense and global without a single-partition window: members are range-partitioned
    and sorted, each row gets its position inside its partition, the result is written to the
    checkpoint folder (computed once, read twice) so the range boundaries cannot change between
    the two passes, and a per-partition offset (one row per partition) is added.
    Output: ``member, skey``.

    With ``group`` (such as ``dimension``), members are numbered separately within each group
    value and ``start`` is a column of the input giving each group's first key; the output keeps
    the group column.
    """
    keys = [group, "member"] if group else ["member"]
    cols = keys + (["_start"] if group else [])
    frame = members.withColumn("_start", start) if group else members
    ranged = (frame.select(*cols)
              .repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "ranged-members")
    per_part = ranged.groupBy(*keys[:-1], "_part").agg(F.count(F.lit(1)).alias("_rows"),
                                                       F.min("_pos").alias("_first"))
    # One row per partition (and group): a bounded table, so ordering it is cheap.
    before = (Window.partitionBy(*keys[:-1]) if group else Window).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*keys[:-1], "_part", "_first",
                              F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = F.col("_start") if group else (start if isinstance(start, Column)
                                                 else F.lit(start))
    return (ranged.join(F.broadcast(offsets), on=[*keys[:-1], "_part"])
            .select(*keys[:-1], "member",
                    (start_col.cast("long") + F.col("_offset") + F.col("_pos") - F.col("_first"))
                    .alias("skey")))


def extend_dimensions(existing: DataFrame, staged: DataFrame,
                      staged_rows: int | None = None) -> DataFrame:
    """Insert-only merge of all dimensions at once: the members to append, with their keys.

    ``existing`` has ``dimension, member, skey``; ``staged`` has ``dimension, member`` (distinct).
    New members are found with one anti join on the natural value and numbered after each
    dimension's current maximum. When ``staged_rows`` (the staged member count, which bounds the
    new members) is at most ``SMALL_KEY_BATCH``, a window partitioned by dimension numbers them
    in one pass; beyond that the range-partitioned :func:`assign_keys` does. Output
    ``dimension, member, skey``.
    """
    fresh = staged.join(existing.select("dimension", "member"), on=["dimension", "member"],
                        how="left_anti")
    # At most one row per dimension, so the first keys are broadcast.
    firsts = existing.groupBy("dimension").agg((F.max("skey") + 1).alias("_first_key"))
    numbered = fresh.join(F.broadcast(firsts), on="dimension", how="left").withColumn(
        "_first_key", F.coalesce(F.col("_first_key"), F.lit(1)))
    if staged_rows is not None and staged_rows <= SMALL_KEY_BATCH:
        in_order = Window.partitionBy("dimension").orderBy("member")
        return numbered.select(
            "dimension", "member",
            (F.col("_first_key") + F.row_number().over(in_order) - 1).cast("long").alias("skey"))
    return assign_keys(numbered, start=F.col("_first_key"), group="dimension")


def next_key(dimension_table: DataFrame) -> Column:
    """Scalar subquery: one more than the table's largest ``skey`` (1 when empty)."""
    top = dimension_table.agg(F.coalesce(F.max("skey"), F.lit(0)).alias("top")).first()
    return F.lit(int(top["top"]) + 1)


def load_dimension(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Insert-only merge: the rows to append to a dimension for one batch.

    ``existing`` has ``member, skey``; ``staged`` has ``member``. Returns ``member, skey`` of the
    new members only, numbered after the current maximum.
    """
    fresh = new_members(staged, existing)
    return assign_keys(fresh, start=next_key(existing))


def build_fact(washed: DataFrame, dimensions: DataFrame, insert_dt: Column,
               keep_natural: bool = False, batch_members: DataFrame | None = None,
               sizes: dict[str, int] | None = None) -> DataFrame:
    """Fact rows of washed starts: four surrogate keys and the load time.

    ``dimensions`` has ``dimension, member, skey``. Each dimension is first cut down to the
    members this batch uses (``batch_members``: ``dimension, member``, computed when not given);
    that lookup is broadcast when it has at most ``BROADCAST_MAX_ROWS`` rows, otherwise joined by
    shuffle with adaptive skew handling, so a hot video does not land on one task. The row
    counts come from one small aggregate over the batch's members.
    """
    if batch_members is None:
        batch_members = stage_members(washed)
    if sizes is None:
        sizes = member_counts(batch_members)
    rows = washed.select(member_column("datetime").alias("minute_key"), "platform", "site",
                         "video")
    for dimension in DIMENSION_ORDER:
        natural = "minute_key" if dimension == "datetime" else dimension
        keys = dimensions.where(F.col("dimension") == dimension)
        if dimension not in TINY_DIMENSIONS:
            used = batch_members.where(F.col("dimension") == dimension).select("member")
            keys = keys.join(used, on="member", how="left_semi")
        keys = keys.select(F.col("member").alias(natural), F.col("skey").alias(f"{dimension}_skey"))
        if dimension in TINY_DIMENSIONS or sizes.get(dimension, 0) <= BROADCAST_MAX_ROWS:
            keys = F.broadcast(keys)
        rows = rows.join(keys, on=natural, how="left")
    key_cols = [F.col(f"{d}_skey").cast("long").alias(f"{d}_skey") for d in DIMENSION_ORDER]
    extra = [F.col(c) for c in ("minute_key", "platform", "site", "video")] if keep_natural else []
    return rows.select(*key_cols, insert_dt.alias("insert_dt"), *extra)


def dimensions_in_memory(washed: DataFrame, members: DataFrame | None = None,
                         sizes: dict[str, int] | None = None) -> DataFrame:
    """Dimensions built from one batch into empty tables: keys 1..n in code-point order.

    ``members`` (the batch's staged members) and ``sizes`` (their counts) are computed when not
    given. Output ``dimension, member, skey``.
    """
    members = stage_members(washed) if members is None else members
    sizes = member_counts(members) if sizes is None else sizes
    empty = washed.sparkSession.createDataFrame([], "dimension string, member string, skey long")
    return extend_dimensions(empty, members, sum(sizes.values()))
