from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, edge_case_documents
from tests.support import collect_sorted
from velotally.llm.successors import with_next_document


def test_pairs_each_row_with_next_across_ranges_and_wraps_around(spark):
    paired_df = with_next_document(
        documents(spark, *map(str, range(1000))), number=lambda t: t.cast("int")
    )
    assert collect_sorted(paired_df, "doc_id next_number") == [
        (n, (n + 1) % 1000) for n in range(1000)
    ]


def test_each_edge_case_row_has_exactly_one_predecessor(spark):
    rows = collect_sorted(
        with_next_document(edge_case_documents(spark)), "doc_id text next_text"
    )
    assert [row[:2] for row in rows] == sort_rows(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter(text for _, text, _ in rows) == Counter(text for *_, text in rows)
    assert with_next_document(documents(spark)).isEmpty()
