import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    run_reference_sql,
    documents,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_tables_equal, make_df, collect_sorted
from velotally.llm import queries
from velotally.llm.lexical_search import (
    PostingList,
    build_index,
    accumulate_partial_scores,
    search,
    get_top_k_documents,
)
from velotally.operators import joins


def items(spark, *rows):
    return make_df(spark, "item_id long, text string", "item_id text", *rows)


def make_term_list(impacts: dict[int, int], weight: int) -> PostingList:
    docs = sorted(impacts)
    values = np.array([impacts[doc] for doc in docs])
    return PostingList(np.array(docs), values, int(values.max()), weight)


def test_sample_corpus_matches_reference_sql(spark, archive):
    expected = run_reference_sql("benchmark_search", archive)
    assert expected.num_rows
    assert_tables_equal(queries.benchmark_search(spark, archive), expected)


def test_edge_case_rows_across_segments_and_blocks_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    query_df = items(
        spark,
        (1, random_text(1, 6)),
        (1, random_text(1, 6)),
        (1, "and a second text"),
        (2, "İSTANBUL äö ÄÖ 𠮷田,X x\x00x"),
        (3, None),
        (4, "?!"),
        (5, "unheard_of"),
        (6, LONG_TEXT),
        (None, random_text("no id", 3)),
    ).select("*", *(F.lit(1).alias(name) for name in CONFLICTING_COLUMNS))
    extra_docs = documents(spark, *(random_text(seed, 30 + seed) for seed in range(40)))
    docs = edge_case_documents(spark).unionByName(extra_docs, allowMissingColumns=True)
    corpus = write_corpus(tmp_path, documents=docs, benchmark=query_df)

    index = build_index(docs, segment_bytes=5000)
    assert index.select("segment").distinct().count() > 10
    result_df = search(index, query_df, block_terms=1000)
    assert_tables_equal(result_df, run_reference_sql("benchmark_search", corpus))


def test_ties_are_broken_by_ascending_id_with_nulls_last(spark):
    rows = [(doc_id, "same words", None, None) for doc_id in (9, None, 3, 7, 3)]
    index = build_index(
        edge_case_documents(spark, [*rows, (1, "other", None, None)]).coalesce(1)
    )
    query_df = items(spark, (0, "Words"))
    assert collect_sorted(search(index, query_df, k=3), "rank doc_id") == [
        (1, 3),
        (2, 3),
        (3, 7),
    ]
    assert collect_sorted(search(index, query_df), "rank doc_id")[3:] == [
        (4, 9),
        (5, None),
    ]


def test_index_can_be_stored_and_extended(spark, tmp_path):
    docs = documents(spark, *(random_text(seed, 50, "abc") for seed in range(30)))
    for parity in (0, 1):
        write_corpus(
            tmp_path, index=build_index(docs.filter(F.col("doc_id") % 2 == parity))
        )
    query_df = items(spark, (0, random_text("query", 8, "abc")))
    stored_index = queries.read_corpus_table(spark, str(tmp_path), "index")
    assert_tables_equal(
        search(stored_index, query_df), search(build_index(docs), query_df)
    )


@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 11), st.integers(0, 4), min_size=1),
            st.integers(1, 5),
        ),
        max_size=7,
    ),
    st.integers(1, 4),
)
def test_accumulator_pruning_preserves_ranking(terms, k):
    scores = [
        sum(weight * impacts.get(doc, 0) for impacts, weight in terms)
        for doc in range(12)
    ]
    expected = sorted(
        (pair for pair in enumerate(scores) if pair[1]), key=lambda pair: -pair[1]
    )
    assert (
        get_top_k_documents([make_term_list(*term) for term in terms], 12, k)
        == expected[:k]
    )


@pytest.mark.parametrize("common_weight, opened", [(9, 2), (10, 100)])
def test_accumulator_pruning_starts_only_when_new_documents_cannot_tie(
    common_weight, opened
):
    rare_term = make_term_list({50: 1, 60: 1}, weight=10)
    common_term = make_term_list(dict.fromkeys(range(100), 1), common_weight)
    partial_scores, _ = accumulate_partial_scores([rare_term, common_term], 100, k=2)
    assert np.count_nonzero(partial_scores) == opened


def test_empty_tables(spark):
    for texts in ([], [None, " "]):
        assert search(
            build_index(documents(spark, *texts)), items(spark, (1, "a"))
        ).isEmpty()
    result_df = search(build_index(documents(spark, "a")), items(spark))
    assert result_df.isEmpty() and result_df.columns[:2] == ["item_id", "rank"]
