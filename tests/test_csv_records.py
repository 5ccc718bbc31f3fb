"""CSV files with line breaks inside fields, read by many tasks."""

import csv
import os
import random

import pytest

from orderlens.plans.extracts import load_csv_extracts
from orderlens.plans.publish import Publication
from orderlens.schemas import RAW_COLUMNS
from orderlens.sources.csv_records import read_csv
from orderlens.sources.raw import write_csv
from test_jobs import scratch

COLUMNS = ("a", "b", "c")


@pytest.fixture
def small_blocks(spark):
    """Split files into blocks of 2 KB, as a large file would be."""
    sizes = {"spark.sql.files.maxPartitionBytes": "2048", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def made_up_rows(seed: int, count: int) -> list[tuple]:
    pick = random.Random(seed)
    parts = ["x", "é", "😀", " ", ",", '"', "\n", "\r\n", "\\", "\\N", "a,b,c", "word", "#", "'"]
    values = [None, "", "plain", "\n", '"', '""', "long\n" * 900]
    return [tuple(pick.choice(values[:6]) if pick.random() < 0.3 else "".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in COLUMNS) for _ in range(count)] + [
        ("z", values[6], None)
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_with_line_breaks_is_read_by_several_tasks(spark, small_blocks, end):
    rows = made_up_rows(1, 3000)
    path = os.path.join(scratch(), "t.csv")
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(",".join(COLUMNS) + end)
        for row in rows:
            out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + end)
        out.write(end)
    got = read_csv(spark, path, COLUMNS)
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows))


def test_files_that_spark_writes_come_back_unchanged(spark, small_blocks):
    df = spark.createDataFrame([(None, "", "x"), *made_up_rows(2, 500)], "a string, b string, c string").repartition(3)
    path = f"{scratch()}/t.csv"
    write_csv(df, path)
    back = read_csv(spark, path, COLUMNS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_agrees_with_the_csv_module_on_bare_fields(spark):
    path = os.path.join(scratch(), "t.csv")
    with open(path, "w", newline="") as out:
        csv.writer(out).writerows([COLUMNS, (" a ", "1,5", 'say "x"'), ("b\nc", "", "")])
    assert read_csv(spark, path, COLUMNS).collect() == [(" a ", "1,5", 'say "x"'), ("b\nc", None, None)]


@pytest.mark.parametrize("body", ["1,2", "1,2,3,4", '1,2,"3', '1,2"x",3', "a;b;c"])
def test_a_malformed_file_fails(spark, body):
    path = os.path.join(scratch(), "t.csv")
    with open(path, "w") as out:
        out.write(("a,b,c\n" if ";" not in body else "") + f"{body}\n")
    with pytest.raises(Exception):
        read_csv(spark, path, COLUMNS).collect()


def test_a_malformed_record_publishes_nothing_and_a_rerun_replaces(spark):
    source, target = scratch(), scratch()

    def write(extra: str) -> None:
        for table, columns in RAW_COLUMNS.items():
            with open(f"{source}/{table}.csv", "w") as out:  # made-up values
                out.write(",".join(columns) + "\n" + ",".join(["v"] * len(columns)) + "\n" + (extra if table == "raw_orders" else ""))

    write("")
    profile = {(r.table_name, r.column_name): r for r in load_csv_extracts(spark, source, target).collect()}
    assert len(profile) == sum(map(len, RAW_COLUMNS.values())) and profile["orders", "orderid"][2:] == (1, 0, 0, 0, 1)
    good = Publication(spark, target).current_run()
    write("too,few\n")
    with pytest.raises(Exception):
        load_csv_extracts(spark, source, target)
    assert Publication(spark, target).current_run() == good
    write(",".join(["w"] * len(RAW_COLUMNS["raw_orders"])) + "\n")
    load_csv_extracts(spark, source, target)
    assert Publication(spark, target).read("orders").count() == 2
