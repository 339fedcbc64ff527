"""Feed jobs: staged CSV files and delivered JSON files into the raw video table.

Both feeds append to one raw table (``video_raw``) with the feed named in ``source``. A file's
verdict depends on all of its records, so it is decided inside the file's own row; loaded and
skipped files are written to a load history, and files already in the history are never loaded
again. Every job that writes takes a :class:`~starload.warehouse.Warehouse` and a ``load_id``;
writing the same ``load_id`` again replaces its own partition, so a stopped job is rerun safely.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas
from starload.functions import times
from starload.operators import wash
from starload.plans import star_load
from starload.session import materialize, work_root
from starload.sources import csv_text, json_text
from starload.sources.tables import read_table
from starload.warehouse import Warehouse

VIDEO_RAW = "video_raw"
JSON_RAW = "json_raw"
CSV_HISTORY = "csv_load_history"
JSON_HISTORY = "json_load_history"
JSON_QUARANTINE = "json_raw_quarantine"
REJECT_LOADED = "videostart_raw"
REJECT_BAD = "videostart_raw_bad"
REJECT_DISCARD = "videostart_raw_discard"

RAW_TABLE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("videotitle", T.StringType()),
    T.StructField("events", T.StringType()),
])
LANDED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("doc_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("document", T.StringType()),
])
HISTORY = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded", T.BooleanType()),
    T.StructField("rows", T.LongType()),
])


def _not_yet_loaded(files: DataFrame, wh: Warehouse, history: str, load_id: str) -> DataFrame:
    done = wh.read(history, HISTORY).where(F.col("load_id") != load_id).select("file_name")
    return files.join(done, on="file_name", how="left_anti")


# --- CSV -------------------------------------------------------------------------------------

def ingest_csv(files: DataFrame, wh: Warehouse, load_id: str,
               null_tokens: tuple[str, ...] = csv_text.DEFAULT_NULL_TOKENS) -> DataFrame:
    """Append records of good, not yet loaded CSV files to the raw table; return skipped files.

    Writes the rows first and the history second, both under ``load_id``: a restart before the
    history is written recomputes the same file set and rewrites the same partition.
    """
    fresh = _not_yet_loaded(files, wh, CSV_HISTORY, load_id)
    judged = csv_text.with_records(fresh, null_tokens).select("file_name", "records", "loaded")
    judged = materialize(judged, "csv-parsed")  # parse each body once for rows and history
    rows = (judged.where("loaded")
            .select("file_name", F.posexplode("records").alias("pos", "rec"))
            .select(F.lit("csv").alias("source"), "file_name",
                    (F.col("pos") + 1).cast("long").alias("position"),
                    *[F.get(F.col("rec.values"), i).alias(c)
                      for i, c in enumerate(csv_text.RAW_COLUMNS)]))
    wh.append(rows, VIDEO_RAW, load_id)
    history = judged.select("file_name", "loaded",
                            F.when(F.col("loaded"), F.size("records").cast("long")).alias("rows"))
    wh.write_partition(history, CSV_HISTORY, load_id)
    return wh.read(CSV_HISTORY, HISTORY).where((F.col("load_id") == load_id) & ~F.col("loaded"))


def raw_rows(wh: Warehouse, source: str) -> DataFrame:
    return wh.read(VIDEO_RAW, RAW_TABLE).where(F.col("source") == source)


def _csv_rows_from(wh: Warehouse) -> DataFrame:
    return raw_rows(wh, "csv").select(
        "file_name", F.col("position").alias("record_no"), "datetime", "videotitle", "events")


def ingest_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged CSV files into the raw table, skipping every file with a bad record."""
    wh = Warehouse(spark, work_root(spark, "ingest_csv_files"))
    ingest_csv(read_table(spark, folder, "csv_files"), wh, "csv-0001")
    return _csv_rows_from(wh)


def parse_csv_null_token(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV load with the explicit file format, where unquoted ``NULL`` is null too."""
    files = read_table(spark, folder, "csv_files")
    return csv_text.good_records(files, csv_text.EXPLICIT_NULL_TOKENS)


def csv_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staged CSV file loads, and its record count when it does."""
    return csv_text.file_verdicts(read_table(spark, folder, "csv_files"))


def split_rejects(files: DataFrame, wh: Warehouse, load_id: str) -> DataFrame:
    """Record-by-record load: replace the target with loaded records; bad and discarded apart.

    Returns the judgement of every record. The three outputs are written from one judgement
    stored in the checkpoint folder, so the split stays consistent if an executor is lost.
    """
    judged = materialize(csv_text.judge_records(files), "csv-judged")
    values = ["datetime", "videotitle", "events"]
    wh.replace(judged.where(F.col("outcome") == "loaded").select(*values), REJECT_LOADED)
    wh.write_partition(judged.where(F.col("outcome") == "bad")
                       .select("file_name", "record_no", "record_text"), REJECT_BAD, load_id)
    wh.write_partition(judged.where(F.col("outcome") == "discarded")
                       .select("file_name", "record_no", "record_text"), REJECT_DISCARD, load_id)
    return judged.drop("record_text")


def loader_reject_split(spark: SparkSession, folder: str) -> DataFrame:
    """Judge CSV records one by one into loaded, bad and discarded, padding short records."""
    wh = Warehouse(spark, work_root(spark, "loader_reject_split"))
    return split_rejects(read_table(spark, folder, "csv_files"), wh, "split-0001")


# --- JSON ------------------------------------------------------------------------------------

def ingest_json(files: DataFrame, wh: Warehouse, load_id: str) -> DataFrame:
    """Land documents of good, not yet loaded JSON files; return the skipped files."""
    fresh = _not_yet_loaded(files, wh, JSON_HISTORY, load_id)
    judged = materialize(json_text.with_documents(fresh).select(
        "file_name", "arrived_at", "documents", "loaded"), "json-parsed")
    docs = (judged.where("loaded")
            .select("file_name", "arrived_at", F.posexplode("documents").alias("pos", "document"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("doc_no"), "arrived_at",
                    "document"))
    wh.append(docs, JSON_RAW, load_id)
    history = judged.select("file_name", "loaded",
                            F.when(F.col("loaded"), F.size("documents").cast("long"))
                            .alias("rows"))
    wh.write_partition(history, JSON_HISTORY, load_id)
    return wh.read(JSON_HISTORY, HISTORY).where((F.col("load_id") == load_id) & ~F.col("loaded"))


def landed_documents(wh: Warehouse) -> DataFrame:
    return wh.read(JSON_RAW, LANDED)


def ingest_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land delivered JSON files as one document per row, skipping files that do not parse."""
    wh = Warehouse(spark, work_root(spark, "ingest_json_files"))
    ingest_json(read_table(spark, folder, "json_files"), wh, "json-0001")
    return landed_documents(wh).select("file_name", "doc_no", "document")


def json_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each delivered JSON file loads, and how many documents it holds."""
    return json_text.file_verdicts(read_table(spark, folder, "json_files"))


def json_to_raw(docs: DataFrame, wh: Warehouse, load_id: str) -> None:
    """Append projected documents to the raw table; over-limit documents go to quarantine."""
    append_within_limits(json_text.project_raw(docs), wh, load_id, "json")


def append_within_limits(projected: DataFrame, wh: Warehouse, load_id: str, source: str) -> None:
    """Append documents with their raw columns to the raw table, and set aside those over a limit."""
    over_limit = json_text.over_limit()
    projected = materialize(projected.select(
        "file_name", "doc_no", "datetime", "videotitle", "events", over_limit.alias("over_limit"),
        F.when(over_limit, F.col("document")).alias("document")), "json-projected")
    wh.append(projected.where(~F.col("over_limit")).select(
        F.lit(source).alias("source"), "file_name", F.col("doc_no").alias("position"),
        "datetime", "videotitle", "events"), VIDEO_RAW, load_id)
    wh.write_partition(projected.where("over_limit").select("file_name", "doc_no", "document"),
                       JSON_QUARANTINE, load_id)


def _json_rows_from(wh: Warehouse) -> DataFrame:
    return raw_rows(wh, "json").select(
        "file_name", F.col("position").alias("doc_no"), "datetime", "videotitle", "events")


def json_documents_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Project landed JSON documents into raw rows, setting aside over-limit documents."""
    wh = Warehouse(spark, work_root(spark, "json_documents_to_raw"))
    ingest_json(read_table(spark, folder, "json_files"), wh, "json-0001")
    json_to_raw(landed_documents(wh), wh, "json-0001")
    return _json_rows_from(wh)


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of JSON-fed raw rows breaking a column limit or the washed not-null time."""
    projected = json_text.project_raw(json_text.documents(read_table(spark, folder, "json_files")))
    starts = wash.start_filter(F.col("events"), F.col("videotitle"))
    unparseable = starts & times.parse_event_time(F.col("datetime")).isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    limits = schemas.RAW_LIMITS
    counts = projected.agg(
        count_if(F.length("datetime") > limits["datetime"]).alias("datetime_long"),
        count_if(F.length("videotitle") > limits["videotitle"]).alias("videotitle_long"),
        count_if(F.length("events") > limits["events"]).alias("events_long"),
        count_if(unparseable).alias("datetime_unparseable"),
    )
    return counts.select(F.expr(
        "stack(4, 'datetime', 'too_long', datetime_long, 'videotitle', 'too_long', "
        "videotitle_long, 'events', 'too_long', events_long, 'datetime', 'unparseable_start', "
        "datetime_unparseable) as (column_name, rule, rows)"))


# --- both feeds ------------------------------------------------------------------------------

def load_feeds(spark: SparkSession, folder: str, wh: Warehouse, load_id: str) -> DataFrame:
    """Run both feeds into ``wh`` and return the raw table."""
    ingest_csv(read_table(spark, folder, "csv_files"), wh, load_id)
    ingest_json(read_table(spark, folder, "json_files"), wh, load_id)
    json_to_raw(landed_documents(wh).where(F.col("load_id") == load_id), wh, f"{load_id}-json")
    return wh.read(VIDEO_RAW, RAW_TABLE)


def video_raw_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The raw video table assembled from good CSV records and projected JSON documents."""
    wh = Warehouse(spark, work_root(spark, "video_raw_from_feeds"))
    return load_feeds(spark, folder, wh, "feeds-0001").drop("load_id")


def feed_starts_by_platform_site(spark: SparkSession, folder: str) -> DataFrame:
    """Video starts per feed, platform and site."""
    wh = Warehouse(spark, work_root(spark, "feed_starts_by_platform_site"))
    raw = load_feeds(spark, folder, wh, "feeds-0001")
    washed = wash.wash_with_time(raw, keep=("source",))
    return washed.groupBy("source", "platform", "site").agg(F.count(F.lit(1)).alias("starts"))


def stage_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files of both feeds with their size in UTF-8 bytes and arrival time."""
    def listing(name: str, kind: str) -> DataFrame:
        return read_table(spark, folder, name).select(
            "file_name", F.lit(kind).alias("kind"),
            F.octet_length("body").cast("long").alias("bytes"), "arrived_at")
    return listing("csv_files", "csv").unionByName(listing("json_files", "json"))


# --- files out -------------------------------------------------------------------------------

def write_csv(df: DataFrame, path: str, compression: str | None = "gzip",
              mode: str = "errorifexists", rows_per_file: int = 200_000) -> None:
    """Write CSV in the loader's dialect to a new folder, each file with a header.

    Every value is quoted, so that an empty text and the text ``\\N`` differ from null, which is an
    unquoted empty field. (Spark's own CSV writer leaves such texts unquoted, or quotes nulls too.)
    The files of an empty frame have no header.
    """
    fields = [F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'),
                                                         F.lit('""')), F.lit('"')), F.lit(""))
              for c in df.columns]
    line = F.concat_ws(",", *fields)
    # The lower 33 bits number the rows of a task, which fill one file after the other.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    header = F.lit(",".join(df.columns) + "\n")
    writer = df.select(F.when(row % rows_per_file == 0, F.concat(header, line)).otherwise(line)
                       .alias("value")).write.mode(mode).option("maxRecordsPerFile", rows_per_file)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write operational rows as gzip CSV with a header, and read them back unchanged."""
    path = f"{work_root(spark, 'export_raw_csv')}/video_init_csv"
    rows = read_table(spark, folder, "video_init")
    write_csv(rows.select("datetime", "videotitle", "events",
                          F.substring(F.col("create_time").cast("string"), 1, 19)
                          .alias("create_time")), path)
    texts = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))
    records = texts.select(F.explode(csv_text.parse_records(F.col("body"))).alias("rec"))
    values = F.col("rec.values")
    return records.select(F.get(values, 0).alias("datetime"), F.get(values, 1).alias("videotitle"),
                          F.get(values, 2).alias("events"),
                          F.get(values, 3).cast("timestamp_ntz").alias("create_time"))


def sample_head_rows(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` operational rows by insert time (then the text columns), as one CSV file.

    ``orderBy().limit()`` plans a per-partition top-n, so only ``n`` rows per task reach the
    final merge; the sample is written as a single file with a header and no index column.
    """
    rows = read_table(spark, folder, "video_init")
    order = [F.col(c).asc_nulls_first() for c in ("create_time", "datetime", "videotitle",
                                                  "events")]
    sample = materialize(rows.orderBy(*order).limit(n), "sample")
    path = f"{work_root(spark, 'sample_head_rows')}/sample"
    write_csv(sample.coalesce(1), path, compression=None)
    return sample


# --- the star from staged CSV files ----------------------------------------------------------

def batch_star_load(spark: SparkSession, folder: str,
                    insert_dt: _dt.datetime | None = None) -> DataFrame:
    """Load staged CSV files into an empty star schema and return fact rows with their members.

    Starts with unparseable time are quarantined; the four dimensions and the fact are written;
    a rerun of the same load id changes nothing; staging is empty afterwards.
    """
    wh = Warehouse(spark, work_root(spark, "batch_star_load"))
    ingest_csv(read_table(spark, folder, "csv_files"), wh, "csv-0001")
    star_load.load_star(raw_rows(wh, "csv"), wh, "star-0001", insert_dt=insert_dt)
    return star_load.fact_with_members(wh).select(
        "datetime_skey", "platform_skey", "site_skey", "video_skey", "minute_key", "platform",
        "site", "video")


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------

STAGE_FILE_MANIFEST_SQL = r"""
SELECT file_name, 'csv' AS kind, octet_length(encode(body)) AS bytes, arrived_at FROM csv_files
UNION ALL
SELECT file_name, 'json' AS kind, octet_length(encode(body)) AS bytes, arrived_at FROM json_files"""

# The CSV round trip gives back the operational rows unchanged.
EXPORT_RAW_CSV_SQL = r"""
SELECT datetime, videotitle, events, create_time FROM video_init"""

SAMPLE_HEAD_ROWS_SQL = r"""
SELECT datetime, videotitle, events, create_time FROM video_init
ORDER BY create_time NULLS FIRST, datetime NULLS FIRST, videotitle NULLS FIRST,
         events NULLS FIRST
LIMIT 10000"""


# The CSV dialect read with DuckDB's RE2 (the same grammar without possessive quantifiers):
# records after the header, fields per record, decoded values and the rules that flag a record.
_SQL_QUOTED_OPEN = r'"[^"]*(?:""[^"]*)*'
_SQL_FIELD = r'(?:' + _SQL_QUOTED_OPEN + r'(?:"[^,\n]*|\z)|[^,\n"][^,\n]*)?'
_SQL_RECORD = _SQL_FIELD + r'(?:,' + _SQL_FIELD + r')*'
_SQL_CLOSED = _SQL_QUOTED_OPEN + '"'


def _csv_records_sql(null_tokens: str) -> str:
    return r"""
WITH texts AS (
  SELECT file_name,
    regexp_replace(CASE WHEN strpos(body, chr(10)) = 0 THEN ''
                        ELSE substr(body, strpos(body, chr(10)) + 1) END, '\n\z', '') AS data
  FROM csv_files),
recs AS (
  SELECT file_name, CASE WHEN data = '' THEN []::VARCHAR[]
    ELSE regexp_extract_all(chr(10) || data, '\n(""" + _SQL_RECORD + r""")', 1) END AS texts
  FROM texts),
numbered AS (
  SELECT file_name, generate_subscripts(texts, 1) AS record_no, unnest(texts) AS rec FROM recs),
tokens AS (
  SELECT file_name, record_no, regexp_extract_all(',' || rec, ',(""" + _SQL_FIELD + r""")', 1)
    AS toks
  FROM numbered),
judged AS (
  SELECT file_name, record_no, len(toks) AS n,
    list_bool_or(list_transform(toks, lambda t: starts_with(t, '"')
                 AND NOT regexp_full_match(t, '""" + _SQL_CLOSED + r"""'))) AS malformed,
    list_transform(toks, lambda t: CASE WHEN starts_with(t, '"')
        THEN CASE WHEN regexp_full_match(t, '""" + _SQL_CLOSED + r"""')
                  THEN replace(substr(t, 2, length(t) - 2), '""', '"') END
        ELSE CASE WHEN t = '' OR t IN """ + null_tokens + r""" THEN NULL ELSE t END END) AS vals
  FROM tokens),
flagged AS (
  SELECT *, vals[1] AS v1, vals[2] AS v2, vals[3] AS v3,
    coalesce(length(vals[1]) > 30, false) OR coalesce(length(vals[2]) > 200, false)
      OR coalesce(length(vals[3]) > 150, false) AS too_long
  FROM judged)"""


_GOOD_FILE_ROWS = r""",
bad_files AS (SELECT DISTINCT file_name FROM flagged WHERE n <> 3 OR malformed OR too_long)
SELECT file_name, CAST(record_no AS BIGINT) AS record_no, v1 AS datetime, v2 AS videotitle,
  v3 AS events
FROM flagged WHERE file_name NOT IN (SELECT file_name FROM bad_files)"""

INGEST_CSV_FILES_SQL = _csv_records_sql(r"('\N')") + _GOOD_FILE_ROWS

PARSE_CSV_NULL_TOKEN_SQL = _csv_records_sql(r"('\N', 'NULL')") + _GOOD_FILE_ROWS

CSV_FILE_VERDICTS_SQL = _csv_records_sql(r"('\N')") + r""",
bad_files AS (SELECT DISTINCT file_name FROM flagged WHERE n <> 3 OR malformed OR too_long),
counts AS (SELECT file_name, count(*) AS records FROM flagged GROUP BY file_name)
SELECT f.file_name, b.file_name IS NULL AS loaded,
  CASE WHEN b.file_name IS NULL THEN coalesce(c.records, 0) END AS records
FROM csv_files f LEFT JOIN bad_files b USING (file_name) LEFT JOIN counts c USING (file_name)"""

LOADER_REJECT_SPLIT_SQL = _csv_records_sql(r"('\N')") + r"""
SELECT file_name, CAST(record_no AS BIGINT) AS record_no,
  CASE WHEN n > 3 OR malformed OR too_long THEN 'bad'
       WHEN v1 IS NULL AND v2 IS NULL AND v3 IS NULL THEN 'discarded' ELSE 'loaded' END AS outcome,
  CASE WHEN NOT (n > 3 OR malformed OR too_long) THEN v1 END AS datetime,
  CASE WHEN NOT (n > 3 OR malformed OR too_long) THEN v2 END AS videotitle,
  CASE WHEN NOT (n > 3 OR malformed OR too_long) THEN v3 END AS events
FROM flagged"""


# The star loaded from the good CSV records: dense keys per dimension in code-point order.
BATCH_STAR_LOAD_SQL = ("WITH raw AS (" + INGEST_CSV_FILES_SQL + "\n),\n"
                       + wash.washed_starts_sql("raw", "NULL") + r""",
ok AS (SELECT strftime(event_time, '%Y%m%d%H%M') AS minute_key, platform, site, video
       FROM washed WHERE event_time IS NOT NULL)
SELECT dense_rank() OVER (ORDER BY minute_key) AS datetime_skey,
  dense_rank() OVER (ORDER BY platform) AS platform_skey,
  dense_rank() OVER (ORDER BY site) AS site_skey,
  dense_rank() OVER (ORDER BY video) AS video_skey,
  minute_key, platform, site, video
FROM ok""")
