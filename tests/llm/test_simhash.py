import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import make_df, collect_sorted
from velotally.llm import queries, simhash
from velotally.llm.popcount_grid import PopcountGrid, find_hamming_links


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_close_pairs(fingerprints: list[int], max_distance: int):
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


@settings(database=None, deadline=None)
@given(st.text("aAbÄä \t\x0b\x1c\x85 𠮷", max_size=40))
def test_fingerprints_match_reference_implementation(text):
    assert simhash.simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_long_text_is_not_truncated():
    for text in (LONG_TEXT, "same " * 70_000):
        assert simhash.simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("width", [2, 4, 8, 16])
def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(width):
    left, right = np.random.default_rng(width).integers(0, 2**64, (2, 200), np.uint64)
    bits = (
        np.unpackbits(side.view("u1")).reshape(200, -1, width) for side in (left, right)
    )
    popcounts = [segments.sum(2, int) for segments in bits]
    grid = PopcountGrid(3, width)
    lower_bound = np.bitwise_count(grid.embed(left) ^ grid.embed(right))
    assert (lower_bound == np.abs(popcounts[0] - popcounts[1]).sum(axis=1)).all()
    assert (lower_bound <= np.bitwise_count(left ^ right)).all()


@pytest.mark.parametrize(
    ("distance", "width", "tile_rows"),
    [(3, 2, 8192), (3, 2, 150), (1, 4, 500), (4, 8, 500)],
)
def test_grid_components_match_brute_force(spark, distance, width, tile_rows):
    rng = random.Random(distance)
    # Isolated pairs at Hamming distances 1 to 5, plus a dense cluster that skews its grid cells.
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), 1 + n % 5))
        for n in range(len(centres))
    ]
    dense_cluster = (centres[2] ^ rng.getrandbits(22) for _ in range(400))
    fingerprints = list(
        {*centres, *map(int.__xor__, centres, flip_masks), *dense_cluster}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    df = make_df(spark, "fingerprint long", "fingerprint", *zip(signed))
    edges = find_hamming_links(df, PopcountGrid(distance, width), tile_rows).collect()
    actual = reference_connected_components(
        len(fingerprints), (map(signed.index, edge) for edge in edges)
    )
    assert actual == reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, distance)
    )


def test_sample_corpus_matches_brute_force(spark, archive):
    docs = queries.read_corpus_table(spark, archive, "documents")
    ids, texts = zip(*collect_sorted(docs, "doc_id text"))
    fingerprints = [simhash.simhash(text.encode()) % 2**64 for text in texts]
    components = reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root], doc_id == ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, components)
    ]
    assert collect_sorted(queries.near_duplicates(spark, archive)) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words = random_text("chain", 3120).split()
    texts = [" ".join(words[shift : shift + 3000]) for shift in range(0, 120, 2)]
    fingerprints = [simhash.simhash(text.encode()) % 2**64 for text in texts]
    components = reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 3)
    )
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 3
        for i, root in enumerate(components)
    )
    groups_df = simhash.find_near_duplicate_groups(documents(spark, *texts))
    assert collect_sorted(groups_df, "doc_id component_id") == list(
        enumerate(components)
    )


def test_edge_case_rows(spark):
    groups_df = simhash.find_near_duplicate_groups(edge_case_documents(spark))
    blanks = [
        (2, 2, True),
        (3, 2, False),
        (4, 2, False),
        (None, 2, False),
        (None, 2, False),
    ]
    duplicates = [(1, 1, True), (1, 1, False), (6, 1, False)]
    singletons = [(1, 1, True), (5, 5, True), (-7, -7, True), (None, None, True)]
    assert collect_sorted(groups_df, "doc_id component_id keep") == sort_rows(
        blanks + duplicates + singletons
    )
    assert simhash.find_near_duplicate_groups(documents(spark)).isEmpty()
