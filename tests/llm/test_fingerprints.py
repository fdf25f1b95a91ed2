import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    uses_python_udf,
    write_corpus,
)
from tests.support import make_df, collect_sorted
from velotally.llm import fingerprints, queries
from velotally.llm.fingerprints import containment, merge, resemblance, sketch


def reference_fingerprint(text: str | None) -> tuple[list[int], int | None]:
    words = (text or "").encode().lower().split()
    hashes = set()
    for start in range(max(len(words) - 4, bool(words))):
        value = 42
        for word in words[start : start + 5]:
            value = xxhash.xxh64_intdigest(word, value)
        hashes.add(value >> 1)
    return sorted(value for value in hashes if value < 2**60), min(hashes, default=None)


def compare_sketches(spark, left_text, right_text, sketch_fn):
    pair_df = make_df(
        spark, "one string, other string", "one other", (left_text, right_text)
    )
    sketches = pair_df.select(
        *(sketch(F.col(name)).alias(name) for name in pair_df.columns)
    )
    return sketches.select(sketch_fn(F.col("one"), F.col("other"))).first()[0]


def test_edge_case_sketches_contain_every_hash_below_the_threshold(spark):
    sketches = fingerprints.fingerprint_documents(edge_case_documents(spark))
    assert sketches.collect() == [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert not uses_python_udf(sketches)
    assert fingerprints.fingerprint_documents(documents(spark)).isEmpty()


def test_containment_detects_a_short_text_inside_a_much_longer_one(spark):
    quote = random_text("quote", 1500)
    book = random_text("book", 40_000)
    assert compare_sketches(spark, quote, f"{book} {quote}", containment) == 1
    assert compare_sketches(
        spark, quote, f"{book} {quote}", resemblance
    ) == pytest.approx(0.036, abs=0.01)
    book_with_half_quote = f"{random_text('quote', 750)} {book}"
    assert compare_sketches(
        spark, quote, book_with_half_quote, containment
    ) == pytest.approx(0.5, abs=0.1)


def test_merged_sketches_equal_the_sketch_of_the_full_text(spark):
    words = random_text("whole", 600).split()
    merged = compare_sketches(
        spark, " ".join(words[:304]), " ".join(words[300:]), merge
    )
    assert merged == reference_fingerprint(" ".join(words))


@pytest.mark.parametrize(
    ("one", "other", "wanted"),
    [(None, " ", 1), ("a b", "A  b", 1), ("a b", "c", 0), ("", "c", 0)],
)
def test_similarity_of_short_texts_with_no_hash_below_the_threshold(
    spark, one, other, wanted
):
    assert compare_sketches(spark, one, other, resemblance) == wanted
    assert compare_sketches(spark, one, other, containment) is None


def test_containment_against_a_merged_corpus_sketch(spark):
    texts = [random_text(seed, 400) for seed in range(3)]
    corpus_sketches = fingerprints.fingerprint_documents(
        documents(spark, *texts[:2], texts[0])
    )
    query_sketches = fingerprints.fingerprint_documents(
        documents(spark, texts[1], texts[2], None)
    )
    estimates = fingerprints.estimate_containment(
        query_sketches, fingerprints.merge_sketches(corpus_sketches)
    )
    assert collect_sorted(estimates) == [(0, 1), (1, 0), (2, None)]


def test_resemblance_after_an_edit_matches_set_based_reference(spark, tmp_path):
    def reference_resemblance(left_text: str, right_text: str) -> float:
        (left_hashes, left_min), (right_hashes, right_min) = reference_fingerprint(
            left_text
        ), reference_fingerprint(right_text)
        union = {*left_hashes, *right_hashes}
        return (
            len({*left_hashes} & {*right_hashes}) / len(union)
            if union
            else left_min == right_min
        )

    texts = [None, "", "a b", "A b", *(random_text(n // 3, 10 * n) for n in range(200))]
    corpus_dir = write_corpus(tmp_path, documents=documents(spark, *texts))
    report = queries.edited_text_fingerprints(spark, corpus_dir, F.concat)
    filled_texts = [text or "" for text in texts]
    expected = [
        (
            doc_id,
            len(text),
            reference_resemblance(text, text + next_text),
            reference_resemblance(text, next_text),
        )
        for doc_id, (text, next_text) in enumerate(
            zip(filled_texts, filled_texts[1:] + filled_texts[:1])
        )
    ]
    assert collect_sorted(report, "doc_id n_chars near_edited near_next") == expected
    assert not uses_python_udf(report)
