"""Warehouse tables: empty reads, partition replacement, finish markers, truncation."""

from pyspark.sql import types as T

from starload.session import materialize
from starload.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def rows(spark, values):
    return spark.createDataFrame(values, SCHEMA)


def test_missing_table_reads_empty_with_load_id(spark, scratch):
    wh = Warehouse(spark, scratch)
    empty = wh.read("t", SCHEMA)
    assert empty.count() == 0 and empty.columns == ["k", "n", "load_id"]
    created = wh.create("t", SCHEMA)
    assert created.count() == 0


def test_partition_replacement_and_markers(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write_partition(rows(spark, [("a", 1)]), "t", "1")
    wh.write_partition(rows(spark, [("b", 2)]), "t", "2")
    wh.write_partition(rows(spark, [("c", 3), ("d", 4)]), "t", "1")  # replaces load 1 only
    got = sorted((r.k, r.load_id) for r in wh.read("t", SCHEMA).collect())
    assert got == [("b", "2"), ("c", "1"), ("d", "1")]
    assert not wh.finished("1")
    wh.finish("1")
    assert wh.finished("1") and not wh.finished("2")


def test_truncate_keeps_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(rows(spark, [("a", 1)]), "staging")
    wh.truncate("staging", SCHEMA)
    after = wh.read_plain("staging", SCHEMA)
    assert after.count() == 0 and after.schema.fieldNames() == ["k", "n"]


def test_materialize_cuts_lineage(spark):
    df = rows(spark, [("a", 1), ("b", 2)])
    stored = materialize(df.where("n > 1"), "test")
    assert [tuple(r) for r in stored.collect()] == [("b", 2)]
    assert stored.inputFiles()
