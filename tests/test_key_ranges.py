"""Test range-partitioned JDBC scans for completeness, balance and safe predicate pushdown."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    make_df,
    get_physical_plan,
    collect_sorted,
)
from velotally.sources.database import Database

KEY_COLUMNS = ["race_id", "bib"]
BOUNDARY_VALUES = [None, -(2**63), -1, 0, 1, 2**63 - 1]
VALUES = (
    st.sampled_from(BOUNDARY_VALUES)
    | st.integers(-5, 5)
    | st.integers(-(2**63), 2**63 - 1)
)
KEY_LISTS = st.lists(st.tuples(VALUES, VALUES), max_size=40)
# One race holds a third of the rows, and a single outlier ID widens the key range.
SKEWED_KEYS = [
    *((7, bib * bib) for bib in range(2000)),
    *((race_id, bib) for race_id in range(1000, 1400) for bib in range(10)),
    (2**62, None),
]


def results(spark, keys):
    return make_df(
        spark, "race_id long, bib long, note string", "race_id bib", *keys, note="a "
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [(None, None)] * 3,
        [(race, bib) for race in BOUNDARY_VALUES for bib in BOUNDARY_VALUES] * 2,
    ],
)
def test_null_boundary_and_duplicate_keys_round_trip(spark, keys):
    database = Database.from_session(spark)
    database.replace_table("t", results(spark, keys), KEY_COLUMNS)
    assert_tables_equal(
        database.sql_table_scan(spark, "t", KEY_COLUMNS), results(spark, keys)
    )


def test_replaced_table_is_reindexed_and_read_in_balanced_partitions(spark):
    database = Database.from_session(spark)
    for keys in ([(1, 1)], SKEWED_KEYS):
        database.replace_table("t", results(spark, keys), KEY_COLUMNS)
    partition_counts_df = (
        database.sql_table_scan(spark, "t", KEY_COLUMNS)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        collect_sorted(partition_counts_df, "count")
        == [(pytest.approx(750, rel=1 / 15),)] * 8
    )
    indexes_df = spark.read.jdbc(
        database.url, "(SELECT conglomeratename FROM sys.sysconglomerates) c"
    )
    assert ("RANGES_OF_T",) in collect_sorted(indexes_df)


def test_pushes_down_numeric_but_not_string_predicates(spark):
    database = Database.from_session(spark)
    database.replace_table("t", results(spark, [(1, bib) for bib in range(10)]))
    filtered_df = database.sql_table_scan(spark, "t", KEY_COLUMNS).filter(
        "bib > 7 AND note > 'a'"
    )
    (pushed_filters,) = (
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "PushedFilters" in line
    )
    assert "GreaterThan(bib,7)" in pushed_filters and "(note," not in pushed_filters
    assert collect_sorted(filtered_df) == [(1, 8, "a "), (1, 9, "a ")]
