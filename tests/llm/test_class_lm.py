import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import collect_sorted
from velotally.llm import class_lm, exchange, queries
from velotally.llm.word_units import END, UNKNOWN_UNIT

WORD_CLASSES = [
    ["the", "a", "this"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "eats", "hears"],
]


def reference_tokenize(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [END]


def lookup_words(
    model: class_lm.ClassModel, words: list[str], column: str
) -> np.ndarray:
    lookup = dict(model.classes.table.select("name", column).collect())
    return np.array(
        [
            lookup.get(word, lookup.get(UNKNOWN_UNIT + word[-3:], lookup[UNKNOWN_UNIT]))
            for word in words
        ]
    )


def lookup_classes(model: class_lm.ClassModel, words: list[str]) -> np.ndarray:
    return lookup_words(model, words, "value")


def test_move_unit_picks_the_class_with_the_highest_likelihood():
    rng = np.random.default_rng(2)
    units = np.append(rng.integers(0, 9, 150), 0)
    prev_units = np.roll(units, 1)
    classes = np.array([0, 1, 2, 3, 1, 2, 3, 1, 2])

    def counts_after_move(unit: int, target_class: int) -> np.ndarray:
        new_classes = np.where(np.arange(9) == unit, target_class, classes)
        return (
            np.bincount(
                new_classes[prev_units] * 4 + new_classes[units], minlength=16
            ).reshape(4, 4)
            * 1.0
        )

    for unit in range(1, 9):
        bigram_counts = counts_after_move(unit, classes[unit])
        neighbour_counts = (
            np.bincount(
                classes[adjacent[(current == unit) & (adjacent != unit)]], minlength=4
            )
            for current, adjacent in ((prev_units, units), (units, prev_units))
        )
        self_transitions = ((prev_units == unit) & (units == unit)).sum()
        best_class = exchange.move_unit(
            bigram_counts, classes[unit], *neighbour_counts, self_transitions
        )
        assert best_class == max(
            (1, 2, 3),
            key=lambda target: exchange.log_likelihood(counts_after_move(unit, target)),
        )
        assert (bigram_counts == counts_after_move(unit, best_class)).all()


def test_move_unit_breaks_ties_by_picking_the_first_class():
    bigram_counts = np.zeros((4, 4))
    boundary_counts = np.array([2.0, 0, 0, 0])
    bigram_counts[0, 3] = bigram_counts[3, 0] = 2
    assert (
        exchange.move_unit(bigram_counts, 3, boundary_counts, boundary_counts, 0) == 1
    )


def test_join_and_broadcast_lookups_give_the_same_classes_and_scores(
    spark, as_if_large
):
    docs = documents(
        spark, None, "äöü𠮷 ß", *(random_text(seed, 300) for seed in range(40))
    )
    join_model, broadcast_model = (
        class_lm.fit_class_model(
            docs.where("doc_id < 30"), 6, 1, min_count=3, shipped_words=count
        )
        for count in (20, 100_000)
    )
    assert (
        len(join_model.frequent) == 20 and len(join_model.classes.shipped.names) == 21
    )
    assert len(broadcast_model.classes.shipped.names) > 500
    assert collect_sorted(join_model.classes.table) == collect_sorted(
        broadcast_model.classes.table
    )
    join_scores, broadcast_scores = (
        collect_sorted(class_lm.score_documents(docs, model))
        for model in (join_model, broadcast_model)
    )
    assert join_scores == [pytest.approx(row) for row in broadcast_scores]


def test_learned_classes_match_parts_of_speech(spark):
    rng = random.Random(1)
    texts = [" ".join(map(rng.choice, WORD_CLASSES * 3)) for _ in range(200)]
    model = class_lm.fit_class_model(
        documents(spark, *texts).repartition(3), n_classes=4
    )
    assert sorted(
        tuple(set(lookup_classes(model, words))) for words in WORD_CLASSES
    ) == [(1,), (2,), (3,)]
    scored = class_lm.score_documents(
        documents(spark, "The cat sees", "sees cat the"), model
    )
    (_, grammatical_perplexity), (_, scrambled_perplexity) = collect_sorted(
        scored, "doc_id perplexity"
    )
    assert grammatical_perplexity < 4 and scrambled_perplexity > 40


def test_every_frequent_word_is_a_unit_with_exact_bigram_counts(spark):
    words = [f"{number}ing" for number in range(70_000)]
    texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(2)
    ]
    model = class_lm.fit_class_model(documents(spark, *texts), 4, sweeps=1, min_count=2)
    assert len(set(lookup_words(model, words, "unit"))) == len(words)

    class_ids = lookup_classes(
        model, [token for text in texts for token in reference_tokenize(text)]
    )
    bigram_counts = np.bincount(
        np.roll(class_ids, 1) * 4 + class_ids, minlength=16
    ).reshape(4, 4)
    marginal_probs = (bigram_counts.sum(axis=1) + 0.5) / (bigram_counts.sum() + 2)
    conditional_probs = (bigram_counts + marginal_probs) / (
        bigram_counts.sum(axis=1, keepdims=True) + 1
    )
    assert model.transitions == pytest.approx(
        0.9 * conditional_probs + 0.1 * marginal_probs
    )


def test_edge_case_scores_match_the_formula_when_most_words_are_joined(spark):
    train_rows = EDGE_CASE_ROWS[:2] + EDGE_CASE_ROWS[3:6] + EDGE_CASE_ROWS[8:9]
    model = class_lm.fit_class_model(
        edge_case_documents(spark, train_rows), 5, sweeps=1, shipped_words=50
    )
    counts = Counter(
        token for _, text, *_ in train_rows for token in reference_tokenize(text)
    )
    class_mass = 0.5 + np.bincount(
        lookup_classes(model, list(counts)), np.add(list(counts.values()), 0.5), 5
    )
    assert model.class_mass == pytest.approx(class_mass)
    assert model.transitions.sum(axis=1) == pytest.approx(np.ones(5))

    def reference_scores(text: str | None) -> tuple:
        tokens = reference_tokenize(text)
        class_ids = lookup_classes(model, tokens)
        train_counts = np.array([counts[token] for token in tokens])
        token_probs = (
            model.transitions[np.roll(class_ids, 1), class_ids]
            * (train_counts + 0.5)
            / class_mass[class_ids]
        )
        unigram_probs = (train_counts + 0.5) / (
            counts.total() + 0.5 * (len(counts) + 1)
        )
        return (
            len(tokens),
            (train_counts > 0).sum(),
            np.log10(token_probs).sum(),
            np.log10(unigram_probs).sum(),
        )

    scored = class_lm.score_documents(edge_case_documents(spark), model).drop(
        "perplexity"
    )
    expected = sort_rows(
        (doc_id, *reference_scores(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert collect_sorted(scored) == [pytest.approx(row) for row in expected]


def test_model_beats_unigram_baseline_on_held_out_text(spark, archive):
    scores = queries.perplexity_scores(spark, archive).toPandas()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.95


def test_empty_tables(spark):
    model = class_lm.fit_class_model(documents(spark), n_classes=2, sweeps=1)
    assert class_lm.score_documents(documents(spark), model).isEmpty()
    scored = class_lm.score_documents(documents(spark, "a"), model)
    assert collect_sorted(scored, "n_tokens n_known score") == [
        (2, 0, pytest.approx(math.log10(0.25)))
    ]
