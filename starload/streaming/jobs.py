"""The streaming jobs and their one-shot runners.

Each ``start_*`` function starts a query and returns it; ``trigger`` is a ``DataStreamWriter
.trigger`` keyword dict (``{"processingTime": "1 minute"}`` for the scheduled loads,
``{"availableNow": True}`` to drain what is there and stop). Sources are folders or globs; a
one-file table can be followed through a glob that matches only it, see :func:`table_glob`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload import schemas
from starload.operators import changes, monitor, star, wash
from starload.plans import extraction, feeds, logs, records, star_load
from starload.session import materialize, work_root
from starload.sources import json_text
from starload.sources.tables import read_table
from starload.streaming.consumers import follow, load_id_of, unread
from starload.warehouse import Warehouse

DRAIN = {"availableNow": True}
EVERY_MINUTE = {"processingTime": "1 minute"}
# Names under which the followers of the landed documents and of the raw table record what they read.
RAW_PROJECTION = "raw_projection"
STAR_LOAD = "star_load"


def table_glob(folder: str, name: str) -> str:
    """A path that a file stream can follow for the one-file table ``name`` in ``folder``.

    A file stream needs a folder or a glob; the character class turns the file name into a
    glob that matches exactly that file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _start(stream: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str,
           trigger: dict) -> StreamingQuery:
    def each_batch(df: DataFrame, batch_id: int) -> None:
        handler(df, load_id_of(df, batch_id))

    return (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def _files(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- staged files --------------------------------------------------------------------------

def start_csv_ingest(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                     trigger: dict = DRAIN, max_files: int | None = None) -> StreamingQuery:
    """Load each new staged CSV file into the raw table, skipping bad files whole."""
    return _start(_files(spark, source, schemas.STAGED_FILES, max_files),
                  lambda df, load_id: feeds.ingest_csv(df, wh, load_id), checkpoint, trigger)


def start_json_ingest(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                      trigger: dict = DRAIN, max_files: int | None = None) -> StreamingQuery:
    """Land each new delivered JSON file as documents, skipping files that do not parse."""
    return _start(_files(spark, source, schemas.STAGED_FILES, max_files),
                  lambda df, load_id: feeds.ingest_json(df, wh, load_id), checkpoint, trigger)


def start_json_to_raw(spark: SparkSession, wh: Warehouse, checkpoint: str,
                      trigger: dict = EVERY_MINUTE, max_files: int | None = None
                      ) -> StreamingQuery:
    """Project newly landed documents into the raw table; runs only when new documents exist."""
    return follow(wh, feeds.JSON_RAW, feeds.LANDED, RAW_PROJECTION,
                  lambda df, load_id: feeds.json_to_raw(df, wh, load_id), checkpoint, trigger,
                  max_files)


def start_raw_to_star(spark: SparkSession, wh: Warehouse, checkpoint: str,
                      trigger: dict = EVERY_MINUTE, max_files: int | None = None
                      ) -> StreamingQuery:
    """Load rows newly appended to the raw table, of whatever feed, into the star."""
    return follow(wh, feeds.VIDEO_RAW, feeds.RAW_TABLE, STAR_LOAD,
                  lambda df, load_id: star_load.load_star(df, wh, load_id, check_lengths=True),
                  checkpoint, trigger, max_files)


# --- operational rows ----------------------------------------------------------------------

def start_star_load(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                    trigger: dict = EVERY_MINUTE, max_files: int | None = None
                    ) -> StreamingQuery:
    """Keep the star current from new raw rows: each batch is one ``load_star``."""
    stream = _files(spark, source, schemas.VIDEO_INIT, max_files)
    return _start(stream, lambda df, load_id: star_load.load_star(df, wh, load_id), checkpoint,
                  trigger)


MINUTE_COUNTS = "minute_counts"
_MINUTE_SCHEMA = schemas.T.StructType([
    schemas.T.StructField("minute_key", schemas.T.StringType()),
    schemas.T.StructField("starts", schemas.T.LongType()),
])


def start_starts_per_minute(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                            trigger: dict = EVERY_MINUTE, max_files: int | None = None
                            ) -> StreamingQuery:
    """Running start counts per event minute; the state lives in the query's checkpoint.

    A streaming aggregation in update mode: each batch emits the minutes whose count changed,
    with their new totals, and they are written under the batch's load id. Without a watermark
    a late start updates its own minute whatever its age.
    """
    washed = wash.wash(_files(spark, source, schemas.VIDEO_INIT, max_files))
    counts = (washed.groupBy(star.member_column("datetime").alias("minute_key"))
              .agg(F.count(F.lit(1)).alias("starts")))

    def each_batch(df: DataFrame, batch_id: int) -> None:
        wh.write_partition(df, MINUTE_COUNTS, load_id_of(df, batch_id))

    return (counts.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def minute_counts(wh: Warehouse) -> DataFrame:
    """The current count of each minute: its row from the latest batch that updated it."""
    rows = wh.read(MINUTE_COUNTS, _MINUTE_SCHEMA)
    latest = rows.groupBy("minute_key").agg(F.max_by("starts", "load_id").alias("starts"))
    return latest


# --- change log, record stream, logs -------------------------------------------------------

CAPTURED = "captured_inserts"


def start_change_capture(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                         records_path: str, trigger: dict = DRAIN,
                         max_files: int | None = None) -> StreamingQuery:
    """Follow the change log and publish each inserted row as a flat JSON record."""
    def handle(df: DataFrame, load_id: str) -> None:
        rows = changes.capture_inserts(df)
        wh.write_partition(rows, CAPTURED, load_id)
        written = wh.read(CAPTURED, rows.schema).where(F.col("load_id") == load_id)
        flat = F.to_json(F.struct(*[F.col(c) for c in changes.FLAT_COLUMNS]),
                         {"ignoreNullFields": "false"})
        # A replayed batch replaces its own earlier attempt under the same load id.
        extraction.publish_records(
            written.select(F.lit(changes.PARTITION_KEY).alias("partition_key"),
                           flat.alias("record")), f"{records_path}/load_id={load_id}",
            mode="overwrite")

    return _start(_files(spark, source, schemas.CHANGE_EVENTS, max_files), handle, checkpoint,
                  trigger)


ENVELOPES = "change_envelopes"
OPERATIONAL_TABLE = "video_init"


def start_envelope_landing(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                           records_path: str, trigger: dict = DRAIN,
                           max_files: int | None = None) -> StreamingQuery:
    """Follow the change log: publish the operational table's inserted rows and land them."""
    def handle(df: DataFrame, load_id: str) -> None:
        inserted = df.where(F.col("table_name") == OPERATIONAL_TABLE)
        envelopes = materialize(changes.change_envelopes(inserted), "envelopes")
        extraction.publish_records(
            envelopes.select("partition_key", F.col("envelope").alias("record")),
            f"{records_path}/load_id={load_id}", mode="overwrite")
        wh.append(envelopes.select(
            F.concat(F.lit("log-"), F.col("log_pos").cast("string")).alias("file_name"),
            F.col("row_index").cast("long").alias("doc_no"),
            F.col("envelope").alias("document")), ENVELOPES, load_id)

    return _start(_files(spark, source, schemas.CHANGE_EVENTS, max_files), handle, checkpoint,
                  trigger)


def start_envelopes_to_raw(spark: SparkSession, wh: Warehouse, checkpoint: str,
                           trigger: dict = EVERY_MINUTE, max_files: int | None = None
                           ) -> StreamingQuery:
    """Unwrap newly landed change envelopes into the raw table."""
    landed = schemas.T.StructType([f for f in feeds.LANDED.fields if f.name != "arrived_at"])
    return follow(wh, ENVELOPES, landed, RAW_PROJECTION,
                  lambda df, load_id: feeds.append_within_limits(
                      json_text.unwrap_envelopes(df), wh, load_id, "change_log"),
                  checkpoint, trigger, max_files)


STREAM_RAW = "stream_raw"
SEEN = "seen_sequence_numbers"
STREAM_QUARANTINE = "stream_records_quarantine"
_SEEN_SCHEMA = schemas.T.StructType([
    schemas.T.StructField("sequence_number", schemas.T.StringType())])
_STREAM_RAW_SCHEMA = schemas.T.StructType([
    schemas.T.StructField("sequence_number", schemas.T.StringType()),
    schemas.T.StructField("partition_key", schemas.T.StringType()),
    schemas.T.StructField("datetime", schemas.T.StringType()),
    schemas.T.StructField("videotitle", schemas.T.StringType()),
    schemas.T.StructField("events", schemas.T.StringType()),
])


def records_to_raw(batch: DataFrame, wh: Warehouse, load_id: str) -> None:
    """Land a batch of record batches: drop redeliveries, quarantine bad payloads, append rows.

    The first delivery of a sequence number in stream order (arrival, batch id, position) is
    kept; sequence numbers kept by earlier batches are in the ``seen`` table, which is written
    after the rows, both under the batch's load id.
    """
    unnested = materialize(records.unnest_records(batch, keep=("arrived_at",)), "records")
    # Numbers grow with time, so a batch's range is found in few of the files written before.
    low, high = unnested.agg(F.min("sequence_number"), F.max("sequence_number")).first()
    seen = wh.read(SEEN, _SEEN_SCHEMA).where(
        (F.col("load_id") != load_id) & F.col("sequence_number").between(low, high))
    first = (unnested.groupBy("sequence_number")
             .agg(F.min(F.struct("arrived_at", "batch_id", "position", "partition_key",
                                 "payload")).alias("r"))
             .select("sequence_number", "r.batch_id", "r.position", "r.partition_key",
                     "r.payload")
             .join(seen, on="sequence_number", how="left_anti"))
    # One document and nothing after it; built-in readers accept text after the first object.
    whole = json_text.split_documents(F.col("payload"))
    first = first.withColumn("is_object", F.coalesce(
        F.json_object_keys("payload").isNotNull() & (F.size(whole) == 1), F.lit(False)))
    first = materialize(first, "records-first")
    kept = json_text.project_raw(first.where("is_object"), document="payload")
    wh.write_partition(kept.select("sequence_number", "partition_key", "datetime", "videotitle",
                                   "events"), STREAM_RAW, load_id)
    # The same rows join the shared raw video table, named by their delivering batch.
    wh.append(kept.where(~json_text.over_limit()).select(
        F.lit("records").alias("source"),
        F.concat(F.lit("batch-"), F.col("batch_id").cast("string")).alias("file_name"),
        F.col("position").cast("long").alias("position"), "datetime", "videotitle", "events"),
        feeds.VIDEO_RAW, load_id)
    wh.write_partition(first.where(~F.col("is_object")).select("sequence_number", "payload"),
                       STREAM_QUARANTINE, load_id)
    wh.write_partition(first.select("sequence_number"), SEEN, load_id)


def start_records_to_raw(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                         trigger: dict = DRAIN, max_files: int | None = None) -> StreamingQuery:
    """Consume the record stream into raw rows, dropping redelivered records."""
    return _start(_files(spark, source, schemas.RECORD_BATCHES, max_files),
                  lambda df, load_id: records_to_raw(df, wh, load_id), checkpoint, trigger)


STREAM_ALERTS = "stream_alerts"


def start_error_alerts(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                       trigger: dict = DRAIN, max_files: int | None = None) -> StreamingQuery:
    """Watch log deliveries and write a notification for every delivery with an error event."""
    def handle(df: DataFrame, load_id: str) -> None:
        events = logs.decode_logs(df, wh, load_id)
        wh.write_partition(monitor.alerts(monitor.error_events(events)), STREAM_ALERTS, load_id)

    return _start(_files(spark, source, schemas.LOG_BATCHES, max_files), handle, checkpoint,
                  trigger)


# --- one-shot runs over a data folder ------------------------------------------------------

def _run(spark: SparkSession, label: str):
    root = work_root(spark, label)
    return Warehouse(spark, f"{root}/warehouse"), f"{root}/checkpoint"


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Auto-ingest staged CSV files into the raw table as they arrive, skipping bad files."""
    wh, ckpt = _run(spark, "stream_csv_ingest")
    drain(start_csv_ingest(spark, table_glob(folder, "csv_files"), wh, ckpt))
    return feeds.raw_rows(wh, "csv").select(
        "file_name", F.col("position").alias("record_no"), "datetime", "videotitle", "events")


def stream_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Auto-ingest delivered JSON files into the landed-document table as they arrive."""
    wh, ckpt = _run(spark, "stream_json_ingest")
    drain(start_json_ingest(spark, table_glob(folder, "json_files"), wh, ckpt))
    return feeds.landed_documents(wh).select("file_name", "doc_no", "document")


def stream_json_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Land the JSON files, then project the landed documents as a change stream."""
    wh, ckpt = _run(spark, "stream_json_to_raw")
    drain(start_json_ingest(spark, table_glob(folder, "json_files"), wh, f"{ckpt}-land"))
    drain(start_json_to_raw(spark, wh, f"{ckpt}-raw", trigger=DRAIN))
    return feeds.raw_rows(wh, "json").select(
        "file_name", F.col("position").alias("doc_no"), "datetime", "videotitle", "events")


def stream_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the star current from operational rows read as a stream; report starts per member."""
    wh, ckpt = _run(spark, "stream_star_load")
    drain(start_star_load(spark, table_glob(folder, "video_init"), wh, ckpt, trigger=DRAIN))
    return star_load.starts_per_member(wh)


def stream_feeds_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the star current from both file feeds, through the raw table; starts per member."""
    wh, ckpt = _run(spark, "stream_feeds_to_star")
    drain(start_csv_ingest(spark, table_glob(folder, "csv_files"), wh, f"{ckpt}-csv"))
    drain(start_json_ingest(spark, table_glob(folder, "json_files"), wh, f"{ckpt}-json"))
    drain(start_json_to_raw(spark, wh, f"{ckpt}-raw", trigger=DRAIN))
    drain(start_raw_to_star(spark, wh, f"{ckpt}-star", trigger=DRAIN))
    return star_load.starts_per_member(wh)


def change_log_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star from rows inserted into the operational table, by way of their envelopes."""
    wh, ckpt = _run(spark, "change_log_to_star")
    drain(start_envelope_landing(spark, table_glob(folder, "change_events"), wh, f"{ckpt}-log",
                                 f"{wh.root}/records"))
    drain(start_envelopes_to_raw(spark, wh, f"{ckpt}-raw", trigger=DRAIN))
    drain(start_raw_to_star(spark, wh, f"{ckpt}-star", trigger=DRAIN))
    return star_load.starts_per_member(wh)


def stream_starts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Video starts per event minute, counted continuously from operational rows."""
    wh, ckpt = _run(spark, "stream_starts_per_minute")
    drain(start_starts_per_minute(spark, table_glob(folder, "video_init"), wh, ckpt,
                                  trigger=DRAIN))
    return minute_counts(wh)


def stream_change_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the change log as a stream and publish each inserted row as a flat record."""
    wh, ckpt = _run(spark, "stream_change_capture")
    drain(start_change_capture(spark, table_glob(folder, "change_events"), wh, ckpt,
                               f"{wh.root}/records"))
    return wh.read(CAPTURED, schemas.CAPTURED_INSERTS).drop("load_id")


def stream_records_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the record stream, drop redelivered records and land each as a raw row."""
    wh, ckpt = _run(spark, "stream_records_to_raw")
    drain(start_records_to_raw(spark, table_glob(folder, "record_batches"), wh, ckpt))
    return wh.read(STREAM_RAW, _STREAM_RAW_SCHEMA).drop("load_id")


def stream_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Watch log deliveries as a stream and emit one notification per delivery with an error."""
    wh, ckpt = _run(spark, "stream_error_alerts")
    drain(start_error_alerts(spark, table_glob(folder, "log_batches"), wh, ckpt))
    return wh.read(STREAM_ALERTS, schemas.ALERTS).drop("load_id")


# The pending-changes report stops the consumer of landed documents at this arrival time.
PENDING_FROM = "2024-03-16 00:00:00"


def pending_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents that the raw projection has not read yet, without moving it on.

    The projection runs after the files that arrived before ``PENDING_FROM`` have landed, and not
    again after the others.
    """
    wh, ckpt = _run(spark, "pending_changes")
    files = read_table(spark, folder, "json_files")
    cut = F.lit(PENDING_FROM).cast("timestamp_ntz")
    feeds.ingest_json(files.where(F.col("arrived_at") < cut), wh, "landed-0001")
    drain(start_json_to_raw(spark, wh, ckpt, trigger=DRAIN))
    feeds.ingest_json(files.where(F.col("arrived_at") >= cut), wh, "landed-0002")
    return unread(wh, feeds.JSON_RAW, feeds.LANDED, RAW_PROJECTION).select("file_name", "doc_no")


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------
# The final state of the streaming jobs equals these batch readings over the same tables.

STARTS_PER_MINUTE_SQL = ("WITH " + wash.WASHED_STARTS_SQL + r"""
SELECT strftime(event_time, '%Y%m%d%H%M') AS minute_key, count(*) AS starts
FROM washed WHERE event_time IS NOT NULL GROUP BY 1""")

STARTS_PER_STAR_MEMBER_SQL = ("WITH " + wash.WASHED_STARTS_SQL + r"""
SELECT strftime(event_time, '%Y%m%d%H%M') AS minute_key, platform, site, video,
  count(*) AS starts
FROM washed WHERE event_time IS NOT NULL GROUP BY ALL""")
