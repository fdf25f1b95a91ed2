import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    edge_case_documents,
    random_text,
    uses_python_udf,
)
from tests.support import assert_tables_equal, make_df, collect_sorted
from velotally.llm import decontamination, queries
from velotally.llm.row_keys import ROW_KEY, add_row_keys
from velotally.operators import joins


def items(spark, *rows):
    return make_df(spark, "item_id long, text string", "item_id text", *rows)


def assert_equals_brute_force(spark, corpus_dir, glob_suffix):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet{glob_suffix}'"
        )
    expected = connection.sql(queries.definition("benchmark_overlap")).to_arrow_table()
    assert set(expected["contaminated"].to_pylist()) == {True, False}
    assert_tables_equal(queries.benchmark_overlap(spark, str(corpus_dir)), expected)


def test_sample_corpus_matches_reference_sql(spark, archive):
    assert_equals_brute_force(spark, archive, "")


def test_edge_cases_match_reference_sql_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    tail = " ".join(LONG_TEXT.split()[-12:])
    benchmark = [
        (2, tail),
        (10, tail),
        (10, tail),
        (3, None),
        (4, "?!"),
        (5, "ÄÖ"),
        (6, "äö"),
        (7, random_text(1, 10).upper()),
        (7, random_text("same id", 3)),
        (None, random_text("no id", 11)),
    ]
    edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    items(spark, *benchmark).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert_equals_brute_force(spark, tmp_path, "/*.parquet")


def test_overlapping_matches_merge_into_spans(spark):
    docs = documents(spark, "x A, b; c d y b c d", "a b x c d", "d c b a")
    report = decontamination.overlap_report(
        docs, items(spark, (1, "a b c d")), window=3
    )
    assert collect_sorted(report) == [
        (0, 9, 7, [(1, 5), (6, 9)], [1]),
        (1, 5, 0, [], []),
        (2, 4, 0, [], []),
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_with_repeated_words_matches_linear_scan(spark, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbc", k=30) for _ in range(6)]
    phrases = [rng.choices("aabcz", k=length) for length in (1, 2, 3, 3, 4, 4, 5, 5, 6)]

    def find_match_end(text, phrase, start):
        remaining = iter(enumerate(text[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, token in remaining if token == word), None)
            for word in phrase
        ]
        return ends[0] == start + 1 and ends[-1]

    expected = [
        (phrase_id, doc_id, start, end)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if (end := find_match_end(text, phrase, start))
    ]
    keyed_docs = add_row_keys(documents(spark, *map(" ".join, texts)))
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase long, words array<string>"
    )
    index = decontamination.build_inverted_index(keyed_docs)
    matches = decontamination.find_phrase_matches(index, phrases_df, slop)
    matches_with_ids = matches.join(keyed_docs, ROW_KEY).withColumn(
        "doc_id", F.col("doc.doc_id")
    )
    assert collect_sorted(matches_with_ids, "phrase doc_id start end") == expected
    assert expected and not uses_python_udf(index)


def test_index_filtered_by_phrases_contains_only_their_words_and_end_markers(spark):
    keyed_docs = add_row_keys(documents(spark, "x A y b z", None))
    phrases_df = spark.createDataFrame(
        [(0, ["a", "b"])], "phrase long, words array<string>"
    )
    index = decontamination.build_inverted_index(keyed_docs, phrases_df).join(
        keyed_docs, ROW_KEY
    )
    assert collect_sorted(index.select("doc.doc_id", "pos")) == [
        (0, 1),
        (0, 3),
        (0, 5),
        (1, 0),
    ]


def test_empty_tables(spark):
    assert decontamination.overlap_report(
        documents(spark), items(spark, (1, "a"))
    ).isEmpty()
    report = decontamination.overlap_report(documents(spark, "a"), items(spark))
    assert collect_sorted(report) == [(0, 1, 0, [], [])]
