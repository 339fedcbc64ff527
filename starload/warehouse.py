"""A folder of Parquet tables that loads append to, one ``load_id`` partition per load.

Every table is ``<root>/<table>/load_id=<id>/``. A load writes each table's share with
``overwrite`` of exactly its own partition, so running a load again rewrites the same files
instead of adding copies, and a load that stopped half way is repaired by running it again.
Tables that others follow are appended to instead: the rows are written aside, and one rename makes
them visible.

``compact`` packs the shares of finished loads into few large files, and ``restate`` replaces all rows
of a table. Both write new packs and then a new list of packs; the highest-numbered list is what
readers go by, so they see the table before or after, never between. Partitions whose rows are in a pack
are no longer read, and stay where they are for followers and for readers that have begun;
``superseded`` names them for removal.

A load is finished when its marker row is in ``_loads``; finished loads are skipped. Tables are
read with a declared schema whose last column is ``load_id string``, so partition values are
never type-inferred and an empty table reads as an empty frame. One writer per warehouse is
assumed, as with the sequences the keys stand in for.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADS = "_loads"
# Readers pass over folders whose names start with an underscore.
_ASIDE, _PACKS = "_aside", "_packs"
FILE_BYTES = 256_000_000
# Each file of a pack is sorted by one task, where rows take far more memory than in the file.
FILE_ROWS = 4_000_000
_LOADS_SCHEMA = T.StructType([T.StructField("finished_at", T.TimestampNTZType())])


def with_load_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("load_id", T.StringType())])


def path_missing(err: AnalysisException) -> bool:
    """Whether a read failed only because the path does not exist yet."""
    condition = err.getCondition() if hasattr(err, "getCondition") else None
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame of ``schema``, built in the JVM (no rows pass through Python)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])


class Warehouse:
    """Tables under one root folder (a shared file system or object-store prefix)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def create(self, table: str, schema: T.StructType) -> DataFrame:
        """Create an empty partitioned table if it does not exist, and return a scan of it."""
        if not self._exists(self.path(table)):
            empty_frame(self.spark, schema).write.mode("append").parquet(self.path(table))
        return self.read(table, schema)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, table: str, load_id: str) -> str:
        return f"{self.path(table)}/load_id={load_id}"

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of ``table`` with ``load_id`` as the last column (empty if missing)."""
        current = self._current(table)
        if not current["number"]:
            return self.read_appended(table, schema)
        return self._read_parts(table, schema, current["packs"],
                                self._loads(table) - set(current["loads"]))

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows as their loads wrote them, in the files that followers read."""
        full = with_load_id(schema)
        try:
            return self.spark.read.schema(full).parquet(self.path(table))
        except AnalysisException as err:
            if not path_missing(err):
                raise
            return empty_frame(self.spark, full)

    def write_partition(self, df: DataFrame, table: str, load_id: str,
                        partition_by: tuple[str, ...] = ()) -> None:
        """Replace the ``load_id`` partition of ``table`` with ``df``.

        ``partition_by`` nests further partition folders (such as ``dimension``) inside it.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.partition_path(table, load_id))

    def append(self, df: DataFrame, table: str, load_id: str) -> None:
        """Write the ``load_id`` partition unless it is complete.

        For tables that others follow: they read each file once, so a load that comes again must
        not write its rows to new files.
        """
        if self.complete(table, load_id):
            return
        target = self.partition_path(table, load_id)
        if self._exists(target):  # a share that was not written aside
            self.write_partition(df, table, load_id)
            return
        aside = f"{self.path(table)}/{_ASIDE}/{uuid.uuid4().hex}"
        df.write.parquet(aside)
        self._rename(aside, target)

    def complete(self, table: str, load_id: str) -> bool:
        """Whether the ``load_id`` partition of ``table`` was written to its end."""
        return self._exists(f"{self.partition_path(table, load_id)}/_SUCCESS")

    def replace(self, df: DataFrame, table: str) -> None:
        """Truncate-then-load of an unpartitioned table (staging)."""
        df.write.mode("overwrite").parquet(self.path(table))

    def read_plain(self, table: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as err:
            if not path_missing(err):
                raise
            return empty_frame(self.spark, schema)

    def truncate(self, table: str, schema: T.StructType) -> None:
        """Empty an unpartitioned table and keep its schema."""
        self.replace(empty_frame(self.spark, schema), table)

    def finished(self, load_id: str) -> bool:
        """Whether ``load_id`` finished: one look at its own marker."""
        return self.complete(LOADS, load_id)

    def finished_loads(self) -> DataFrame:
        return self.read(LOADS, _LOADS_SCHEMA)

    def finish(self, load_id: str, when: _dt.datetime | None = None) -> None:
        stamp = when or _dt.datetime.now().replace(microsecond=0)
        marker = self.spark.range(1).select(F.lit(stamp).cast("timestamp_ntz")
                                            .alias("finished_at"))
        self.append(marker, LOADS, load_id)

    # --- packs -------------------------------------------------------------------------------

    def compact(self, table: str, schema: T.StructType) -> bool:
        """Pack the shares of finished loads; returns False if there is nothing new to pack.

        Packs no larger than what is packed now are packed again with it. So a row is rewritten about
        as often as the logarithm of the table's size, and there are about as many packs.
        """
        current = self._current(table)
        new = (self._loads(table) & self._loads(LOADS)) - set(current["loads"])
        if not new:
            return False
        size = sum(self._size(self.partition_path(table, load_id)) for load_id in new)
        kept, again = list(current["packs"]), []
        while kept and kept[-1]["bytes"] <= size:
            again.append(kept.pop())
            size += again[-1]["bytes"]
        self._switch(table, self._read_parts(table, schema, again, new), size, kept,
                     current["loads"] + sorted(new))
        return True

    def restate(self, table: str, rows: DataFrame) -> None:
        """Replace all rows of ``table`` by ``rows``, which have a ``load_id``, in one step."""
        current, loads = self._current(table), self._loads(table)
        size = sum(pack["bytes"] for pack in current["packs"]) + sum(
            self._size(self.partition_path(table, load_id))
            for load_id in loads - set(current["loads"]))
        self._switch(table, rows, size, [], sorted(loads | set(current["loads"])))

    def superseded(self, table: str) -> list[str]:
        """Folders that new readers no longer need."""
        current = self._current(table)
        packs = {pack["folder"] for pack in current["packs"]}
        base = f"{self.path(table)}/{_PACKS}"
        return [self.partition_path(table, load_id)
                for load_id in sorted(self._loads(table) & set(current["loads"]))] + [
            f"{base}/{name}" for name in self._names(base)
            if name not in packs and not name.endswith(".json")]

    def _switch(self, table: str, rows: DataFrame, size: int, kept: list[dict],
                loads: list[str]) -> None:
        """Write a pack, then the list that makes it and the ``kept`` ones the table's packs."""
        base, folder = f"{self.path(table)}/{_PACKS}", uuid.uuid4().hex
        # By all columns, as one load may hold most rows; in the order of loads, so that reads of one
        # load skip the other files.
        columns = ["load_id", *(name for name in rows.columns if name != "load_id")]
        files = max(1, math.ceil(size / FILE_BYTES), math.ceil(rows.count() / FILE_ROWS))
        (rows.repartitionByRange(files, *columns)
         .sortWithinPartitions("load_id").write.parquet(f"{base}/{folder}"))
        packs = [*kept, {"folder": folder, "bytes": self._size(f"{base}/{folder}")}]
        self.write_text(f"{base}/{folder}.list", json.dumps({"packs": packs, "loads": loads}))
        self._rename(f"{base}/{folder}.list",
                     f"{base}/{self._current(table)['number'] + 1:09d}.json")

    def _current(self, table: str) -> dict:
        """The table's packs, the loads whose rows are in them, and the number of that list."""
        base = f"{self.path(table)}/{_PACKS}"
        lists = sorted(name for name in self._names(base) if name.endswith(".json"))
        if not lists:
            return {"number": 0, "packs": [], "loads": []}
        file_system, path = self._file(f"{base}/{lists[-1]}")
        stream = file_system.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return {"number": int(lists[-1].removesuffix(".json")), **json.loads(text)}

    def _read_parts(self, table: str, schema: T.StructType, packs: list[dict],
                    loads: set[str]) -> DataFrame:
        full = with_load_id(schema)
        paths = [f"{self.path(table)}/{_PACKS}/{pack['folder']}" for pack in packs]
        parts = [self.spark.read.schema(full).parquet(*paths)] if paths else []
        if loads:
            parts.append(self.spark.read.schema(full).option("basePath", self.path(table)).parquet(
                *(self.partition_path(table, load_id) for load_id in sorted(loads))))
        if not parts:
            return empty_frame(self.spark, full)
        rows = [part.select(*full.names) for part in parts]
        return rows[0].unionByName(rows[1]) if len(rows) > 1 else rows[0]

    # --- files -------------------------------------------------------------------------------

    def _file(self, path: str):
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def write_text(self, path: str, text: str) -> None:
        """Write a small file from the driver."""
        file_system, path = self._file(path)
        out = file_system.create(path)
        out.write(text.encode())
        out.close()

    def _exists(self, path: str) -> bool:
        file_system, path = self._file(path)
        return file_system.exists(path)

    def _names(self, path: str) -> list[str]:
        file_system, path = self._file(path)
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def _loads(self, table: str) -> set[str]:
        return {name.removeprefix("load_id=") for name in self._names(self.path(table))
                if name.startswith("load_id=")}

    def _size(self, path: str) -> int:
        file_system, path = self._file(path)
        return file_system.getContentSummary(path).getLength()

    def _rename(self, source: str, target: str) -> None:
        file_system, source = self._file(source)
        if not file_system.rename(source, self._file(target)[1]):
            raise OSError(f"can't rename {source} to {target}")
