import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_tables_equal, collect_sorted
from velotally.llm import queries
from velotally.llm.jaccard_join import JaccardJoin, Similarity
from velotally.llm.signature_tree import SignatureJoin
from velotally.llm.words import build_shingle_sets


def shingles(text: str, width: int) -> frozenset:
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    texts: list[str], width: int, percent: int
) -> list[tuple[int, int, int, int]]:
    """Return (left index, right index, intersection size, union size) for every similar pair."""
    indexed_sets = enumerate(shingles(text, width) for text in texts)
    return [
        (left, right, len(left_set & right_set), len(left_set | right_set))
        for (left, left_set), (right, right_set) in combinations(indexed_sets, 2)
        if left_set
        and 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
    ]


def generate_near_duplicates(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate a text and its variants, each replacing or deleting one word of an earlier text."""
    rng = random.Random(seed)
    texts = [random_text(seed, n_words)]
    while len(texts) < n_texts:
        tokens = rng.choice(texts).split()
        tokens[rng.randrange(len(tokens))] = rng.choice(["", "xx", f"new{len(texts)}"])
        texts.append(" ".join(tokens))
    return texts


NEAR_DUPLICATE_TEXTS = [
    *generate_near_duplicates(0, 90, 110),
    *(
        text
        for seed in range(1, 25)
        for text in generate_near_duplicates(seed, 1 + seed % 5, 8 * seed)
    ),
]


def test_sample_corpus_matches_reference_sql(spark, archive):
    expected = run_reference_sql("similar_documents", archive)
    assert expected["component_id"] != expected["same_as"]
    assert_tables_equal(queries.similar_documents(spark, archive), expected)


def test_edge_cases_and_cluster_spanning_many_trees_match_reference_sql(
    spark, tmp_path
):
    edge_case_texts = [
        "a",
        "A",
        "a b",
        "a\tb",
        "b a",
        "a a a",
        "a a a a",
        "ä",
        "Ä",
        LONG_TEXT + " end",
    ]
    extra_rows = [
        (10 + index, text, "xx", "web")
        for index, text in enumerate([*edge_case_texts, *NEAR_DUPLICATE_TEXTS])
    ]
    docs = edge_case_documents(
        spark,
        [*EDGE_CASE_ROWS, (None, random_text("no id", 25), None, None), *extra_rows],
    )
    join = JaccardJoin(docs, Similarity(3, 90), tree_bytes=16_000)
    assert max(batch for (batch,) in collect_sorted(join._visits, "batch")) > 1
    corpus_dir = write_corpus(tmp_path, documents=docs)
    assert_tables_equal(
        join.groups(), run_reference_sql("similar_documents", corpus_dir)
    )


def test_pairs_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    shingle_sets = [shingles(text, 5) for text in NEAR_DUPLICATE_TEXTS]
    expected = [
        (left, right, intersection_size / union_size)
        for left, right, intersection_size, union_size in brute_force_similar_pairs(
            NEAR_DUPLICATE_TEXTS, 5, 80
        )
        if shingle_sets.index(shingle_sets[left]) == left
        and shingle_sets.index(shingle_sets[right]) == right
    ]
    pairs = JaccardJoin(
        documents(spark, *NEAR_DUPLICATE_TEXTS, *NEAR_DUPLICATE_TEXTS[:9]),
        tree_bytes=30_000,
    ).pairs()
    assert (
        len(expected) > len(NEAR_DUPLICATE_TEXTS) and collect_sorted(pairs) == expected
    )


def test_similarity_threshold_is_inclusive_across_trees(spark):
    letters = "a b c d e f g h i j".split()
    texts = [" ".join(letters[:count]) for count in (10, 9, 8)]
    join = JaccardJoin(documents(spark, *texts), Similarity(1, 90), tree_bytes=500)
    assert collect_sorted(join.pairs()) == [(0, 1, 0.9)]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abcA"), min_size=1).map(" ".join),
        min_size=2,
        max_size=60,
    ),
    st.integers(1, 4),
    st.integers(1, 100),
)
def test_joining_two_trees_yields_each_similar_pair_once(texts, width, percent):
    join = SignatureJoin(build_shingle_sets(pa.array(texts), width), percent)
    left_tree = join.tree(range(len(texts) // 2))
    right_tree = join.tree(range(len(texts) // 2, len(texts)))
    actual = [
        link
        for tree_pair in (
            (left_tree, left_tree),
            (left_tree, right_tree),
            (right_tree, right_tree),
        )
        for links in join.links(*tree_pair)
        for link in zip(*links)
    ]
    assert sorted(actual) == [
        link[:3] for link in brute_force_similar_pairs(texts, width, percent)
    ]


@pytest.mark.parametrize(
    "texts",
    [
        pytest.param(
            [random_text(seed // 2, 60) for seed in range(1024)], id="by bitmaps"
        ),
        pytest.param(
            [random_text(0, 10 << index // 128) for index in range(1024)], id="by sizes"
        ),
    ],
)
def test_tree_traversal_prunes_most_pairs(texts):
    join = SignatureJoin(build_shingle_sets(pa.array(texts), 3), 90)
    tree = join.tree(range(len(texts)))
    n_comparisons = sum(
        len(left.sets) * len(right.sets) for left, right in join.leaf_pairs(tree, tree)
    )
    assert n_comparisons <= len(texts) ** 2 / 10
    n_duplicate_pairs = sum(left == right for left, right in combinations(texts, 2))
    assert sum(len(links.left) for links in join.links(tree, tree)) == n_duplicate_pairs


def test_empty_table_blank_texts_and_invalid_threshold(spark):
    assert JaccardJoin(documents(spark)).groups().isEmpty()
    assert collect_sorted(JaccardJoin(documents(spark, None, " ")).groups()) == [
        (0, 0, 0, 0, 0),
        (1, 0, 1, 0, 1),
    ]
    with pytest.raises(ValueError):
        Similarity(percent=0)
