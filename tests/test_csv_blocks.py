"""CSV files read in blocks against the reader of whole files. Texts in this file are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from starload.sources import csv_blocks, csv_text, stage
from starload.sources.tables import read_table
from tests.compare import diff, spark_bag


@pytest.fixture()
def blocks_of(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def check(spark, folder):
    whole = stage.read_stage(spark, folder)
    for got, want in (
            (csv_blocks.file_verdicts(spark, folder), csv_text.file_verdicts(whole)),
            (csv_blocks.good_records(spark, folder), csv_text.good_records(whole)),
            (csv_blocks.judge_records(spark, folder), csv_text.judge_records(whole))):
        assert got.columns == want.columns
        a, b = spark_bag(got), spark_bag(want)
        assert a == b, diff(a, b)


def write(folder, bodies):
    for number, body in enumerate(bodies):
        with open(os.path.join(folder, f"{number:03}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(body)


def test_random_files_in_tiny_blocks(spark, scratch, blocks_of):
    draw = random.Random(3)
    pieces = ['"', '""', ",", "\n", "a", '"b,\nc"', "\\N", "é", "\r", 'x,y,z\n', '"p","q\n\n","r"\n']
    write(scratch, ["", "h", "h\n", "h\n\n", '"h\nx,y,z\n'] + [
        "h,h,h\n" + "".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(60)] + [
        "h\n" + "x,y,z\n" * draw.randint(5, 30) + '"p","q\n\n","r"\n' * 9 for _ in range(5)])
    blocks_of("70")
    check(spark, scratch)


def test_staged_files_in_blocks(spark, odd, scratch, blocks_of):
    bodies = [row.body for row in read_table(spark, odd, "csv_files").where("body is not null").collect()]
    write(scratch, bodies)
    blocks_of(str(sum(map(len, bodies)) // 50))
    check(spark, scratch)


def test_unclosed_quote_does_not_gather_its_file(spark, scratch, blocks_of):
    write(scratch, ['h\na,b,c\n"d,e,f\n' + "a,b,c\n" * 20_000])
    blocks_of("20000")
    rows = {row.record_no: row for row in csv_blocks.records(csv_blocks.read_lines(spark, scratch)).collect()}
    assert len(rows) == 2 and rows[1].text == "a,b,c"
    assert 800 < rows[2].text.count("\n") < 10 * csv_blocks.MAX_CONTINUED
    assert csv_blocks.judge_records(spark, scratch).where(F.col("outcome") == "bad").count() == 1
