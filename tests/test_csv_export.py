"""Round-trip tests for partitioned CSV exports, using synthetic edge-case names."""

import csv

import pytest
from pyspark.sql import functions as F

from tests.support import configured, make_df, collect_sorted
from velotally.sources.csv_export import (
    MANIFEST_PATH,
    write_partitioned,
    read_partitioned,
)

LINES_SCHEMA = "race_id long, category string, pos int, name string"
PARTITION_COLUMNS = ["race_id", "category"]


def round_trip(df, output_dir):
    write_partitioned(df, PARTITION_COLUMNS, ["pos"], str(output_dir))
    return read_partitioned(
        df.sparkSession, LINES_SCHEMA, PARTITION_COLUMNS, str(output_dir)
    )


def test_edge_case_names_and_partition_values_round_trip(spark, tmp_path):
    names = [
        None,
        "",
        " a ",
        'say "hi", twice',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\\",
        "NULL",
        "𠮷 ö",
    ]
    categories = ["", "U23 + Elite", "50%25", "a/b=c", ".hidden", "007", "two\nlines"]
    rows = [
        (-1, category, pos, name)
        for category in categories
        for pos, name in enumerate(names, 1)
    ]
    records = round_trip(
        make_df(spark, LINES_SCHEMA, "race_id category pos name", *rows[::-1]), tmp_path
    )
    assert collect_sorted(records) == sorted((*row, row[2]) for row in rows)


def test_record_numbers_are_sequential_in_large_file(spark, tmp_path):
    df = spark.range(1, 20_001).select(
        F.lit(1).cast("long").alias("race_id"),
        F.lit("Mass").alias("category"),
        F.col("id").cast("int").alias("pos"),
        F.repeat(F.lit("long\n"), 200).alias("name"),
    )
    assert round_trip(df, tmp_path).filter("pos = record_no").count() == 20_000


def test_empty_export_has_no_records(spark, tmp_path):
    assert (
        collect_sorted(round_trip(make_df(spark, LINES_SCHEMA, "pos"), tmp_path)) == []
    )


def test_null_and_empty_partition_keys_stay_distinct_and_files_are_standard_csv(
    spark, tmp_path
):
    categories = [None, "", '""', "__HIVE_DEFAULT_PARTITION__", "Männer"]
    names = ["\ufeffmark", "a\x00b,\x00" * 9, 'x\r\n"y"']
    rows = [
        (1, key, pos, name)
        for key in categories
        for pos, name in enumerate(names * 400, 1)
    ]
    df = make_df(spark, LINES_SCHEMA, "race_id category pos name", *rows)
    assert collect_sorted(round_trip(df, tmp_path).drop("record_no")) == collect_sorted(
        df
    )
    path = tmp_path / "race_id=1/category=Männer/records.csv"
    with path.open(encoding="utf-8", newline="") as file:
        assert [record["name"] for record in csv.DictReader(file)] == names * 400


def test_reader_uses_manifest_and_splits_file_across_tasks(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id DIV 100 AS race_id",
        "'Elite' AS category",
        "int(id % 100 + 1) AS pos",
        "'x' AS name",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        records = round_trip(df, tmp_path)
    (tmp_path / "race_id=0/category=Elite/unlisted.csv").write_text(
        "pos,name\n1,intruder\n"
    )
    assert all(MANIFEST_PATH in name for name in records.inputFiles())
    partition_ids = collect_sorted(
        records.withColumn("task", F.spark_partition_id()).filter("race_id = 0"), "task"
    )
    assert len(partition_ids) == 100 and len(set(partition_ids)) > 1

    modified_path = tmp_path / "race_id=1/category=Elite/records.csv"
    modified_path.write_text(modified_path.read_text().replace("50,x", "50,y"))
    pruned_df = read_partitioned(
        spark, LINES_SCHEMA, PARTITION_COLUMNS, str(tmp_path), where="race_id = 0"
    )
    assert pruned_df.filter("pos = record_no").count() == 100
    with pytest.raises(Exception, match="was changed after its export"):
        records.count()
