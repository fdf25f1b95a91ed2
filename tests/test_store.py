import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan, collect_sorted
from velotally.sources import store as store_module
from velotally.sources.database import Database


def rows(spark, *values):
    return make_df(
        spark, "race_id long, bib long, note string", "race_id bib note", *values
    )


def races(spark, *race_ids):
    return make_df(
        spark, "race_id long", "race_id", *((race_id,) for race_id in race_ids)
    )


def test_replace_all_overwrites_or_clears_only_given_races(spark, store):
    store.replace_table(
        "t", rows(spark, (1, 1, "old"), (2, 1, "old"), (3, 1, None), (3, 1, None))
    )
    store.replace_all({"t": rows(spark, (1, 9, "new"))}, races(spark, 1, 2))
    assert collect_sorted(store.read("t")) == [
        (1, 9, "new"),
        (3, 1, None),
        (3, 1, None),
    ]


def test_interrupted_commit_leaves_tables_unchanged(spark, store):
    store.replace_all(dict.fromkeys("ab", rows(spark, (1, 1, "old"))), races(spark, 1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("a", rows(spark, (1, 1, "new")), races(spark, 1))
        commit.marks["done"] = True
        assert collect_sorted(commit.read("a"), "note") == [("new",)]
        raise KeyboardInterrupt
    assert (
        collect_sorted(store.read("a"))
        == collect_sorted(store.read("b"))
        == [(1, 1, "old")]
    )
    assert store.snapshot().marks == {}


def test_snapshot_is_isolated_from_later_commits(spark, store):
    store.replace_table("t", rows(spark, (1, 1, "old")))
    snapshot = store.snapshot()
    store.replace_table("t", races(spark, 5))
    assert collect_sorted(snapshot.read("t")) == [(1, 1, "old")]
    assert collect_sorted(store.read("t")) == [(5,)]
    assert snapshot.folders().isdisjoint(store.live_folders())


def test_later_of_two_concurrent_commits_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.append("t", races(spark, 1))
        store.replace_table("t", races(spark, 2))
    assert collect_sorted(store.read("t")) == [(2,)]


def test_reads_latest_version_after_old_manifests_expire(spark, store):
    for version in (1, 2, 3):
        with store.commit() as commit:
            commit.marks["number"] = version
    Path(store.folder.path("_commits/00000001.json").removeprefix("file:")).unlink()
    for reader in (store, store_module.Store(spark, store.folder.uri)):
        assert (reader.version, reader.snapshot().marks) == (3, {"number": 3})


def test_schema_mismatch_and_unknown_table_raise(spark, store):
    store.replace_table("t", rows(spark))
    with pytest.raises(ValueError, match="has the columns"):
        store.replace_all({"t": races(spark, 1)}, races(spark, 1))
    with pytest.raises(KeyError):
        store.read("other")


def test_compaction_preserves_mixed_appends_upserts_and_replaces(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLD_PARTS", 3)
    rng, expected_rows = random.Random(2), []
    for step in range(20):
        new_rows = [
            (rng.randrange(6), rng.randrange(3), f"step {step}") for _ in range(4)
        ]
        with store.commit() as commit:
            if step % 3 == 0:
                commit.append("t", rows(spark, *new_rows))
            elif step % 3 == 1:
                commit.upsert("t", rows(spark, *new_rows), ["race_id", "bib"])
                expected_rows = [
                    row
                    for row in expected_rows
                    if row[:2] not in {new_row[:2] for new_row in new_rows}
                ]
            else:
                race_id = rng.randrange(6)
                commit.replace("t", rows(spark, *new_rows), races(spark, race_id))
                expected_rows = [row for row in expected_rows if row[0] != race_id]
        expected_rows += new_rows
        if step % 4 == 3:
            assert collect_sorted(store.read("t")) == sorted(expected_rows)
    assert len(store.live_folders()) < 12

    store.compact("t")
    assert (
        collect_sorted(store.read("t")) == sorted(expected_rows)
        and len(store.live_folders()) == 1
    )


def test_database_scan_prunes_columns_and_partitions_evenly(spark):
    database = Database.from_session(spark)
    database.replace_table("t", races(spark, 1))
    database.replace_table(
        "t", rows(spark, *((-1, bib, "a ") for bib in [None, *range(1, 80)]))
    )
    bibs_df = database.sql_table_scan(spark, "t", ["race_id", "bib"], ["bib"])
    assert "ReadSchema: struct<bib:bigint>" in get_physical_plan(bibs_df)
    assert (
        collect_sorted(bibs_df.groupBy(F.spark_partition_id()).count(), "count")
        == [(10,)] * 8
    )
    assert database.sql_table_scan(spark, "t", ["bib"]).filter("note = 'a'").isEmpty()
