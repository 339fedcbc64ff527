"""The database change log: insert capture, change envelopes and replay into table contents.

Change events carry an array of changed rows; inserts and deletes fill ``values``, updates fill
``before_values`` and ``after_values``. Tables are bags of rows without a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import times
from starload.session import materialize

INSERT, UPDATE, DELETE = "WriteRowsEvent", "UpdateRowsEvent", "DeleteRowsEvent"
ROW_FIELDS = ("DATETIME", "VIDEOTITLE", "EVENTS", "CREATE_TIME")
FLAT_COLUMNS = ("datetime", "videotitle", "events", "create_time")
PARTITION_KEY = "default"


def capture_inserts(changes: DataFrame) -> DataFrame:
    """One flat row per inserted row of every insert event, for any table.

    Output ``log_pos, row_index, schema_name, table_name, datetime, videotitle, events,
    create_time``; update and delete events and empty arrays give no rows.
    """
    inserts = changes.where(F.col("event_type") == INSERT)
    exploded = inserts.select("log_pos", "schema_name", "table_name",
                              F.posexplode("rows").alias("row_index", "row"))
    return exploded.select(
        "log_pos", F.col("row_index").cast("int").alias("row_index"), "schema_name",
        "table_name", *[F.col("row.values")[f].alias(c) for f, c in zip(ROW_FIELDS, FLAT_COLUMNS)])


def encode_change(schema_name: Column, table_name: Column, event_type: Column,
                  values: Column) -> Column:
    """The change envelope ``{schema, table, type, row: {values: {...}}}`` as JSON text.

    Nulls are written as JSON null and ``CREATE_TIME`` as ``yyyy-MM-dd HH:mm:ss`` text.
    """
    row_values = F.struct(
        values["DATETIME"].alias("DATETIME"), values["VIDEOTITLE"].alias("VIDEOTITLE"),
        values["EVENTS"].alias("EVENTS"),
        times.format_seconds(values["CREATE_TIME"]).alias("CREATE_TIME"))
    envelope = F.struct(schema_name.alias("schema"), table_name.alias("table"),
                        event_type.alias("type"), F.struct(row_values.alias("values")).alias("row"))
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def change_envelopes(changes: DataFrame) -> DataFrame:
    """One envelope record per inserted row: ``log_pos, row_index, partition_key, envelope``."""
    inserts = changes.where(F.col("event_type") == INSERT)
    exploded = inserts.select("log_pos", "schema_name", "table_name", "event_type",
                              F.posexplode("rows").alias("row_index", "row"))
    return exploded.select(
        "log_pos", F.col("row_index").cast("int").alias("row_index"),
        F.lit(PARTITION_KEY).alias("partition_key"),
        encode_change(F.col("schema_name"), F.col("table_name"), F.col("event_type"),
                      F.col("row.values")).alias("envelope"))


def change_volume(changes: DataFrame) -> DataFrame:
    """Change events and changed rows per table, event type and day of the event."""
    return (changes.groupBy("table_name", "event_type",
                            times.day_of(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.size("rows")).cast("long").alias("changed_rows")))


# --- replay ------------------------------------------------------------------------------------

def _flat(struct_col: Column) -> Column:
    """A row value with null-safe fields (a null struct reads as a row of nulls)."""
    return F.struct(*[struct_col[f].alias(c) for f, c in zip(ROW_FIELDS, FLAT_COLUMNS)])


def change_ops(changes: DataFrame) -> DataFrame:
    """Bag operations in log order: ``table_name, row, log_pos, seq, kind, delta``.

    Inserts add a copy (+1). Deletes and the first half of updates remove a copy if one exists
    (-1, floored at zero). The second half of an update (``kind = 'update_in'``) adds the new
    value, but only when its removal succeeded; ``seq`` orders the two halves.
    """
    exploded = changes.select("table_name", "event_type", "log_pos",
                              F.posexplode("rows").alias("row_index", "r"))
    seq = F.col("row_index") * 2
    base = [F.col("table_name"), F.col("log_pos")]
    inserts = exploded.where(F.col("event_type") == INSERT).select(
        *base, seq.alias("seq"), _flat(F.col("r.values")).alias("row"),
        F.lit("insert").alias("kind"), F.lit(1).alias("delta"))
    deletes = exploded.where(F.col("event_type") == DELETE).select(
        *base, seq.alias("seq"), _flat(F.col("r.values")).alias("row"),
        F.lit("delete").alias("kind"), F.lit(-1).alias("delta"))
    updates = exploded.where(F.col("event_type") == UPDATE)
    outs = updates.select(*base, seq.alias("seq"), _flat(F.col("r.before_values")).alias("row"),
                          F.lit("update_out").alias("kind"), F.lit(-1).alias("delta"))
    ins = updates.select(*base, (seq + 1).alias("seq"), _flat(F.col("r.after_values")).alias("row"),
                         F.lit("update_in").alias("kind"), F.lit(1).alias("delta"))
    return inserts.unionByName(deletes).unionByName(outs).unionByName(ins)


_KEY = ["table_name", "row"]
# An update is known by its event and its element there.
_UPDATE = ["table_name", "log_pos", "element"]


def _chunk_scan(ops: DataFrame, chunk_span: int,
                deltas: tuple[str, ...] = ("delta",)) -> tuple[DataFrame, DataFrame]:
    """Running sums of each column of ``deltas`` per row value, in two levels.

    With ``S`` the running sum of deltas and ``M`` the running minimum of ``min(0, S)``, the
    copies held after an operation are ``S - M`` (the Lindley recursion of a count floored at
    zero). So that no row value sits whole in one task, operations are cut into chunks of
    ``chunk_span`` log positions: each chunk is scanned on its own, and each chunk's carry-in
    (sum and floored minimum of all earlier chunks of the same value) comes from a window over
    one summary row per chunk. Returns the operations with ``<delta>_sum, <delta>_min,
    <delta>_min_prev`` and the per-chunk carry ``<delta>_sum_before, <delta>_min_before`` with the
    chunk's ``<delta>_total, <delta>_least``.
    """
    ordered = Window.partitionBy(*_KEY, "chunk").orderBy("log_pos", "seq")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*_KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    local = ops.withColumn("chunk", F.floor(F.col("log_pos") / F.lit(chunk_span)))
    local = local.withColumns({f"{d}_sum": F.sum(d).over(upto) for d in deltas})
    local = local.withColumns({f"{d}_min": F.min(f"{d}_sum").over(upto) for d in deltas})
    local = local.withColumns({f"{d}_min_prev": F.lag(f"{d}_min").over(ordered) for d in deltas})
    carry = local.groupBy(*_KEY, "chunk").agg(
        *[F.sum(d).alias(f"{d}_total") for d in deltas],
        *[F.min(f"{d}_sum").alias(f"{d}_least") for d in deltas])
    carry = carry.withColumns({f"{d}_sum_before": F.coalesce(F.sum(f"{d}_total").over(earlier),
                                                             F.lit(0)) for d in deltas})
    return local, carry.withColumns({
        f"{d}_min_before": F.least(F.lit(0), F.coalesce(
            F.min(F.col(f"{d}_sum_before") + F.col(f"{d}_least")).over(earlier), F.lit(0)))
        for d in deltas})


def _held_before(ops: DataFrame, chunk_span: int, deltas: tuple[str, ...]) -> DataFrame:
    """The operations with ``<delta>_held``: copies of their row value held just before them."""
    local, carry = _chunk_scan(ops, chunk_span, deltas)
    joined = local.join(carry, on=[*_KEY, "chunk"])

    def held(d: str) -> Column:
        lowest = F.least(F.col(f"{d}_min_before"), F.col(f"{d}_sum_before") + F.col(f"{d}_min_prev"))
        return F.col(f"{d}_sum_before") + F.col(f"{d}_sum") - F.col(d) - lowest

    return joined.withColumns({f"{d}_held": held(d) for d in deltas})


def _with_previous(ops: DataFrame, chunk_span: int) -> DataFrame:
    """The operations with ``previous``, the one before on the same row value, also across chunks."""
    ops = ops.withColumn("chunk", F.floor(F.col("log_pos") / F.lit(chunk_span)))
    own = F.struct("log_pos", "seq", "element", "open")
    last = ops.groupBy(*_KEY, "chunk").agg(F.max(own).alias("last"))
    last = last.withColumn("last", F.lag("last").over(Window.partitionBy(*_KEY).orderBy("chunk")))
    ordered = Window.partitionBy(*_KEY, "chunk").orderBy("log_pos", "seq")
    return (ops.withColumn("previous", F.lag(own).over(ordered)).join(last, on=[*_KEY, "chunk"])
            .withColumn("previous", F.coalesce("previous", "last")).drop("last", "chunk"))


def _final_counts(ops: DataFrame, chunk_span: int) -> DataFrame:
    """Copies of each row value after all operations: ``table_name, row, copies``."""
    _, carry = _chunk_scan(ops, chunk_span)
    return carry.groupBy(*_KEY).agg(
        (F.sum("delta_total") - F.least(F.lit(0), F.min(F.col("delta_sum_before")
                                                        + F.col("delta_least"))))
        .cast("long").alias("copies"))


def _judge(ops: DataFrame, succeeded: DataFrame, waiting: DataFrame, chunk_span: int) -> DataFrame:
    """What can be said now of the ``waiting`` updates: ``success``, or ``source``, or neither.

    Counts are taken twice, as if all waiting updates failed and as if all succeeded; the truth
    lies between. An update that finds its row in the first count succeeds, one that doesn't in the
    second fails. If the row's only possible copy was brought by a waiting update just before, then
    both updates succeed or both fail, and ``source`` names that update.
    """
    values = (ops.where(F.col("kind") == "update_out").join(waiting, _UPDATE, "left_semi")
              .select(*_KEY).distinct())
    brought = ops.where(F.col("kind") == "update_in")
    known = (ops.where(F.col("kind") != "update_in")
             .unionByName(brought.join(succeeded, _UPDATE, "left_semi"))
             .withColumns({"low": F.col("delta"), "high": F.col("delta"), "open": F.lit(False)}))
    unknown = brought.join(waiting, _UPDATE, "left_semi").withColumns(
        {"low": F.lit(0), "high": F.col("delta"), "open": F.lit(True)})
    active = known.unionByName(unknown).join(values, _KEY, "left_semi")
    counted = _held_before(_with_previous(active, chunk_span), chunk_span, ("low", "high"))
    success = F.when(F.col("low_held") > 0, True).when(F.col("high_held") == 0, False)
    hangs = success.isNull() & (F.col("high_held") == 1) & F.col("previous.open")
    return (counted.where(F.col("kind") == "update_out").join(waiting, _UPDATE, "left_semi")
            .select(*_UPDATE, success.alias("success"),
                    F.when(hangs, F.struct("previous.log_pos", "previous.element")).alias("source")))


def _follow_sources(judged: DataFrame) -> DataFrame:
    """Pass success and failure on along chains of sources, in steps that double in length."""
    hanging = F.col("success").isNull() & F.col("source").isNotNull()
    while not judged.where(hanging).isEmpty():
        sources = judged.select("table_name", F.struct("log_pos", "element").alias("source"),
                                F.col("success").alias("source_success"),
                                F.col("source").alias("next_source"))
        judged = materialize(judged.join(sources, ["table_name", "source"], "left").select(
            *_UPDATE, F.coalesce("success", "source_success").alias("success"),
            F.col("next_source").alias("source")), "replay-step")
    return judged


def replay(changes: DataFrame, chunk_span: int = 1 << 20) -> DataFrame:
    """Final bag contents per table after replaying the log in order.

    Output ``table_name, datetime, videotitle, events, create_time, copies`` for rows held at
    least once. An update's new value is added only when its old value was present, which can
    depend on other updates. A row that is updated again and again makes a chain of such updates,
    which is followed in as many steps as the logarithm of its length. Updates that depend on several
    others at once, as with chains of rows that have equal copies, wait for a further round; each
    round settles at least the first waiting update of every table.
    """
    ops = materialize(change_ops(changes).withColumn("element", F.expr("seq div 2")), "change-ops")
    waiting = ops.where(F.col("kind") == "update_out").select(*_UPDATE)
    succeeded = waiting.limit(0)
    while not waiting.isEmpty():
        judged = _follow_sources(materialize(_judge(ops, succeeded, waiting, chunk_span),
                                             "replay-round"))
        succeeded = materialize(succeeded.unionByName(judged.where("success").select(*_UPDATE)),
                                "replay-succeeded")
        waiting = judged.where("success is null").select(*_UPDATE)
    brought = ops.where(F.col("kind") == "update_in").join(succeeded, _UPDATE, "left_semi")
    final = _final_counts(ops.where(F.col("kind") != "update_in").unionByName(brought), chunk_span)
    return final.where(F.col("copies") > 0).select(
        "table_name", *[F.col("row")[c].alias(c) for c in FLAT_COLUMNS], "copies")
