"""Record-stream jobs: unnest delivered record batches, decode payloads, find redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import codec
from starload.sources.tables import read_table


def unnest_records(batches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: ``batch_id, position, partition_key, sequence_number, payload,
    decoded`` plus ``keep``. ``payload`` is null exactly when base64 or UTF-8 decoding fails."""
    exploded = batches.select("batch_id", *keep, F.posexplode("records").alias("position", "r"))
    payload = codec.decode_base64_utf8(F.col("r.data"))
    return exploded.select(
        "batch_id", F.col("position").cast("int").alias("position"), *keep,
        F.col("r.partition_key").alias("partition_key"),
        F.col("r.sequence_number").alias("sequence_number"),
        payload.alias("payload"), payload.isNotNull().alias("decoded"))


def decode_stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream record batches unnested, each payload decoded from base64 to UTF-8 text."""
    return unnest_records(read_table(spark, folder, "record_batches"))


def redeliveries(records: DataFrame) -> DataFrame:
    """Sequence numbers delivered more than once, with their first and last delivering batch.

    ``records`` has ``sequence_number, batch_id, arrived_at``.
    """
    order = F.struct("arrived_at", "batch_id")
    return (records.groupBy("sequence_number")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min(order)["batch_id"].alias("first_batch_id"),
                 F.max(order)["batch_id"].alias("last_batch_id"))
            .where(F.col("deliveries") > 1))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records delivered more than once and where they first and last arrived."""
    batches = read_table(spark, folder, "record_batches")
    records = batches.select("batch_id", "arrived_at",
                             F.explode("records.sequence_number").alias("sequence_number"))
    return redeliveries(records)


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------

REDELIVERED_RECORDS_SQL = r"""
WITH recs AS (
  SELECT batch_id, arrived_at, unnest(records).sequence_number AS sequence_number
  FROM record_batches)
SELECT sequence_number, count(*) AS deliveries,
  arg_min(batch_id, (arrived_at, batch_id)) AS first_batch_id,
  arg_max(batch_id, (arrived_at, batch_id)) AS last_batch_id
FROM recs GROUP BY sequence_number HAVING count(*) > 1"""

DECODE_STREAM_RECORDS_SQL = r"""
WITH recs AS (
  SELECT batch_id, CAST(i - 1 AS INTEGER) AS position, records[i] AS r
  FROM record_batches, range(1, len(records) + 1) AS t(i)),
decoded AS (
  SELECT *, CASE WHEN regexp_full_match(r.data, '[A-Za-z0-9+/]*={0,2}')
                      AND length(r.data) % 4 = 0
                 THEN try(decode(from_base64(r.data))) END AS payload
  FROM recs)
SELECT batch_id, position, r.partition_key AS partition_key,
  r.sequence_number AS sequence_number, payload, payload IS NOT NULL AS decoded
FROM decoded"""
