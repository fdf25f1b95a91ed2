from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_tables_equal, configured, make_df, collect_sorted
from velotally.llm import filter_audit, queries
from velotally.llm.filter_audit import count_masks, interaction_report
from velotally.sources.store import Store

CLEAN_TEXT = " ".join(f"w{number}" for number in range(200))
DUPLICATE_BIT = 16


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def labels(spark, *rows):
    return make_df(
        spark, "doc_id long, quality int, toxic int", "doc_id quality toxic", *rows
    )


def append_documents(spark, folder: Path, *rows: tuple) -> str:
    """Append (id, text, source) rows as a single file and return the documents table path."""
    docs = edge_case_documents(
        spark, [(doc_id, text, "xx", source) for doc_id, text, source in rows]
    )
    return f"{write_corpus(folder, documents=docs.coalesce(1))}/documents.parquet"


def test_sample_corpus_matches_reference_sql(spark, archive):
    expected = run_reference_sql("filter_interactions", archive)
    assert expected.num_rows % 600 == 0 and sum(expected["redundant"].to_pylist())
    assert_tables_equal(queries.filter_interactions(spark, archive), expected)


def test_edge_cases_and_filter_boundaries_match_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_KEY", 4)
    boundary_texts = [
        CLEAN_TEXT,
        CLEAN_TEXT[3:],
        "a a",
        "a a a",
        "a A",
        "A" + "𠮷" * 49,
        "A" + "𠮷" * 48,
        "Ä",
        "a|b",
    ]
    append_documents(
        spark,
        tmp_path,
        *((100 + index, text, "late") for index, text in enumerate(boundary_texts)),
    )
    append_documents(
        spark,
        tmp_path,
        *((doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_ROWS),
    )
    append_documents(
        spark,
        tmp_path,
        (50, CLEAN_TEXT, ""),
        (1, random_text(1, 40), "tied"),
        (None, "a a", "late"),
    )
    append_documents(
        spark,
        tmp_path,
        (40, CLEAN_TEXT, "web"),
        (41, CLEAN_TEXT, "web"),
        (0, None, "books"),
    )
    label_rows = [
        (1, 1, 0),
        (1, 0, 1),
        (6, 1, None),
        (50, 1, 1),
        (100, None, 1),
        (None, 1, 1),
    ]
    corpus_dir = write_corpus(tmp_path, labels=labels(spark, *label_rows))
    report = queries.filter_interactions(spark, corpus_dir)
    assert_tables_equal(report, run_reference_sql("filter_interactions", corpus_dir))


def test_late_duplicate_with_lower_id_retracts_the_previous_mask(
    spark, tmp_path, store
):
    labels_df = labels(spark, (7, 1, 0))
    columns = "part mask good docs retracted"
    path = append_documents(
        spark, tmp_path, (7, CLEAN_TEXT, "web"), (8, CLEAN_TEXT, "web")
    )
    assert collect_sorted(count_masks(path, labels_df, store), columns) == [
        ("web", 0, True, 1, 0),
        ("web", DUPLICATE_BIT, False, 1, 0),
    ]
    append_documents(spark, tmp_path, (3, CLEAN_TEXT, "books"))
    expected = [
        ("books", 0, False, 1, 0),
        ("web", 0, True, 0, 1),
        ("web", DUPLICATE_BIT, False, 1, 0),
        ("web", DUPLICATE_BIT, True, 1, 0),
    ]
    assert collect_sorted(count_masks(path, labels_df, store), columns) == expected
    assert collect_sorted(count_masks(path, labels_df, store), columns) == expected
    with pytest.raises(ValueError, match="ABCD"):
        count_masks(path, labels_df, store, {"S": filter_audit.too_short})


def test_restart_is_idempotent_after_failure_before_or_after_batch_commit(
    spark, tmp_path, monkeypatch
):
    for doc_id in (9, 5, 1):
        path = append_documents(spark, tmp_path, (doc_id, CLEAN_TEXT, "web"))
    store = Store(spark, str(tmp_path / "audit"))
    labels_df = labels(spark)
    original_add = filter_audit._add_to_counters
    batches = []

    def fail_on_second_batch(changes, commit):
        original_add(changes, commit)
        batches.append(commit)
        assert len(batches) != 2, "stopped"

    monkeypatch.setattr(filter_audit, "_add_to_counters", fail_on_second_batch)
    with pytest.raises(StreamingQueryException, match="stopped"):
        count_masks(path, labels_df, store)
    expected = [(0, 1, 2), (DUPLICATE_BIT, 2, 0)]
    assert (
        collect_sorted(count_masks(path, labels_df, store), "mask docs retracted")
        == expected
    )

    # Simulate a crash after the last batch was stored but before Spark updated its commit log.
    for commit_file in (
        tmp_path / "audit/_streams" / filter_audit.COUNTERS_TABLE / "commits"
    ).glob("*2*"):
        commit_file.unlink()
    assert (
        collect_sorted(count_masks(path, labels_df, store), "mask docs retracted")
        == expected
    )


def test_duplicate_texts_are_preaggregated_per_batch(spark):
    docs = documents(spark, *["hot"] * 500, "cold").coalesce(1)
    masks = (
        filter_audit._compute_masks(docs, labels(spark), {}).toArrow().combine_chunks()
    )
    aggregated = filter_audit._preaggregate_duplicates(
        masks.to_batches()[0], copy_bit=1
    ).to_pylist()
    assert sorted((row["mask"], row["docs"]) for row in aggregated) == [
        (0, 1),
        (0, 1),
        (1, 499),
    ]


def test_two_filter_report_matches_hand_computed_values(spark):
    schema = "part string, mask int, good boolean, toxic boolean, docs long"
    rows = [(0, True, 10), (1, True, 4), (2, False, 2), (3, False, 1)]
    counters = make_df(spark, schema, "mask good docs", *rows, part="web", toxic=False)
    assert collect_sorted(
        interaction_report(counters, "XY").drop("part", "toxic_lost")
    ) == [
        ("XY", 1, 12, 5, 0, 4, 4, 9),
        ("XY", 2, 10, 2, 1, 2, 0, 5),
        ("YX", 1, 14, 3, 0, 2, 0, 5),
        ("YX", 2, 10, 4, 1, 4, 4, 9),
    ]


def test_empty_table(spark, tmp_path, store):
    report = interaction_report(
        count_masks(append_documents(spark, tmp_path), labels(spark), store)
    )
    assert report.isEmpty() and report.columns[-1] == "shapley"
