"""The star load: wash a batch of raw rows, extend the dimensions, append the fact.

``load_star`` is the one function behind the batch CSV load, the day-by-day load and every
streaming micro-batch. Order of writes: staging (every start of the batch, washed or set aside,
in one pass over the raw rows), quarantine, the batch's members, the new members of all four
dimensions (read back before the fact is built), the fact, then both staging tables are emptied
and the finish marker is written. Replaying a finished ``load_id`` does nothing; replaying an
unfinished one rewrites the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import times
from starload.operators import contracts, star, wash
from starload.warehouse import Warehouse

# Staging tables share a folder, so that one write empties them all.
STAGING_AREA = "staging"
STAGING = f"{STAGING_AREA}/videostart_dlt"
QUARANTINE = "videostart_quarantine"
FACT = "factvideostart"
# All four dimensions in one table: <root>/dimensions/load_id=<id>/dimension=<name>/.
DIMENSIONS = "dimensions"
# The batch's distinct members of every dimension (staging, emptied after each load).
MEMBER_STAGING = f"{STAGING_AREA}/dim_dlt"
_STAGED_MEMBER_SCHEMA = schemas.T.StructType([
    schemas.T.StructField("dimension", schemas.T.StringType()),
    schemas.T.StructField("member", schemas.T.StringType()),
])
# Staged starts of one batch: washed rows, and set-aside rows with their raw text and reason.
_STAGING_SCHEMA = schemas.T.StructType(list(schemas.VIDEO_START.fields) + [
    schemas.T.StructField("reason", schemas.T.StringType()),
    schemas.T.StructField("raw_datetime", schemas.T.StringType()),
    schemas.T.StructField("raw_videotitle", schemas.T.StringType()),
    schemas.T.StructField("raw_events", schemas.T.StringType()),
])
QUARANTINE_SCHEMA = schemas.T.StructType(
    list(schemas.VIDEO_RAW.fields) + [schemas.T.StructField("reason", schemas.T.StringType())])
_MEMBER_SCHEMA = schemas.T.StructType([
    schemas.T.StructField("member", schemas.T.StringType()),
    schemas.T.StructField("skey", schemas.T.LongType()),
])
DIMENSION_ROWS = schemas.T.StructType(list(_MEMBER_SCHEMA.fields) + [
    schemas.T.StructField("dimension", schemas.T.StringType()),
])


def read_dimensions(wh: Warehouse) -> DataFrame:
    """All dimensions as ``dimension, member, skey, load_id``."""
    return wh.read(DIMENSIONS, DIMENSION_ROWS).select("dimension", "member", "skey", "load_id")


def read_dimension(wh: Warehouse, dimension: str) -> DataFrame:
    """One dimension as ``member, skey, load_id`` (a partition-pruned read)."""
    return (read_dimensions(wh).where(F.col("dimension") == dimension)
            .select("member", "skey", "load_id"))


def write_dimensions(wh: Warehouse, added: DataFrame, load_id: str) -> None:
    """Write one load's new members of every dimension (``dimension, member, skey``)."""
    wh.write_partition(added.select("member", "skey", "dimension"), DIMENSIONS, load_id,
                       partition_by=("dimension",))


def read_fact(wh: Warehouse) -> DataFrame:
    return wh.read(FACT, schemas.FACT)


def read_quarantine(wh: Warehouse) -> DataFrame:
    """Starts set aside by the loads (unparseable event time), with ``reason`` and ``load_id``."""
    return wh.read(QUARANTINE, QUARANTINE_SCHEMA)


def load_star(raw: DataFrame, wh: Warehouse, load_id: str,
              insert_dt: _dt.datetime | None = None, quarantine: bool = True,
              check_lengths: bool = False) -> bool:
    """Load one batch of raw rows (``datetime, videotitle, events``) into the star.

    Returns False when ``load_id`` had already finished (nothing is done), True otherwise. With
    ``quarantine=False`` a start with an unparseable time fails the load before any write. Rows that
    break the not-null rules of the staged, dimension or fact table fail it too, and with
    ``check_lengths`` also texts over their limits; use it for rows that come from the raw table,
    which has such limits itself.
    """
    def checked(rows: DataFrame, contract: contracts.Contract, where: Column | None = None):
        if not check_lengths:
            contract = contracts.without_lengths(contract)
        return contracts.guarded(rows, contract, where)

    if wh.finished(load_id):
        return False
    raw = raw.select("datetime", "videotitle", "events")
    # One pass over the raw rows stages every start, washed or set aside; staging is a written
    # table, so the members, the fact and the quarantine read it instead of the raw input, and
    # it survives the loss of any executor.
    wh.replace(checked(wash.classify_starts(raw), contracts.VIDEO_START,
                       where=F.col("reason").isNull()), STAGING)
    staged = wh.read_plain(STAGING, _STAGING_SCHEMA)
    set_aside = wash.quarantined_part(staged)
    if quarantine:
        wh.write_partition(set_aside, QUARANTINE, load_id)
    elif not set_aside.isEmpty():
        wh.truncate(STAGING_AREA, _STAGING_SCHEMA)  # the failed load leaves nothing behind
        raise wash.UnparseableStartsError("video starts with an unparseable event time; "
                                          "load with quarantine to set them aside")
    washed = wash.washed_part(staged)
    # The batch's members of all four dimensions, staged once as a table: the anti join, the
    # key assignment and the fact lookups all read it.
    wh.replace(star.stage_members(washed), MEMBER_STAGING)
    members = wh.read_plain(MEMBER_STAGING, _STAGED_MEMBER_SCHEMA)
    sizes = star.member_counts(members)
    before = read_dimensions(wh).where(F.col("load_id") != load_id).drop("load_id")
    added = star.extend_dimensions(before, members, sum(sizes.values()))
    write_dimensions(wh, checked(added, contracts.DIMENSION), load_id)
    dims = read_dimensions(wh).drop("load_id")
    stamp: Column = times.stamp_time(insert_dt)
    fact = star.build_fact(washed, dims, stamp, batch_members=members, sizes=sizes)
    # A fact row without a key would mean a member missing from its dimension: the guard
    # fails the fact write itself, so the load is never marked finished.
    wh.write_partition(checked(fact, contracts.FACT), FACT, load_id)
    # Last, so that a load which stops before is run again and leaves no staged rows.
    wh.truncate(STAGING_AREA, _STAGING_SCHEMA)
    wh.finish(load_id)
    return True


def fact_with_members(wh: Warehouse, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows joined back to their dimensions: keys plus natural values (and ``load_id`` if kept).

    Each dimension is broadcast when its row count (one small aggregate over all four) is within
    ``star.BROADCAST_MAX_ROWS``, so the fact is not shuffled; a larger dimension is joined by
    shuffle, with adaptive skew handling splitting a hot key.
    """
    fact = read_fact(wh).select(*schemas.FACT.fieldNames(), *keep)
    sizes = star.member_counts(read_dimensions(wh))
    out = fact
    for dimension in star.DIMENSION_ORDER:
        natural = "minute_key" if dimension == "datetime" else dimension
        dim = read_dimension(wh, dimension).select(
            F.col("skey").alias(f"{dimension}_skey"), F.col("member").alias(natural))
        if sizes.get(dimension, 0) <= star.BROADCAST_MAX_ROWS:
            dim = F.broadcast(dim)
        out = out.join(dim, on=f"{dimension}_skey", how="left")
    return out


def starts_per_member(wh: Warehouse) -> DataFrame:
    """Fact rows per minute, platform, site and video."""
    return (fact_with_members(wh).groupBy("minute_key", "platform", "site", "video")
            .agg(F.count(F.lit(1)).alias("starts")))


def dimension_members(wh: Warehouse) -> DataFrame:
    """All dimensions as ``dimension, member, skey, load_id``."""
    return read_dimensions(wh)
