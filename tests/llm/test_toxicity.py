from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    TOXIC_WORDS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_toxic_text,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import make_df, collect_sorted
from velotally.llm import queries, toxicity
from velotally.llm.chain_crf import ChainCrf
from velotally.llm.toxic_labels import (
    deduplicate_examples,
    find_toxic_cues,
    build_labelled_passages,
)
from velotally.operators import joins

LABELS_SCHEMA = "doc_id long, toxic int"
SEQUENCE_STARTS = np.array([True, False, False, False, False, True, True, False, False])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where 40 toxic near-duplicates share the harmless word "kumquat"."""
    duplicated_text = f"{random_toxic_text('copied', 200)} kumquat"
    texts = [
        *((random_toxic_text(i, 60), 1) for i in range(40)),
        *((f"{duplicated_text} {i}", 1) for i in range(40)),
        *((random_text(("clean", i), 60), 0) for i in range(300)),
    ]
    labels = [
        *enumerate(label for _, label in texts),
        (None, 1),
        (0, None),
        (1, 0),
        (999, 1),
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, *(text for text, _ in texts)),
        make_df(spark, LABELS_SCHEMA, "doc_id toxic", *labels),
    )


def tagging_probabilities(
    crf: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    taggings = np.array(list(product((0, 1), repeat=len(SEQUENCE_STARTS))))
    prev_tags = np.where(SEQUENCE_STARTS, 2, np.roll(taggings, 1, axis=1))
    scores = crf.transitions[prev_tags, taggings].sum(1) + taggings @ crf.weights[
        features
    ].sum(0)
    return taggings, np.exp(scores) / np.exp(scores).sum()


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(4)
    values = rng.normal(size=11)
    features = rng.integers(0, 5, (2, len(SEQUENCE_STARTS)))

    def build_crf(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(parameters[:5], parameters[5:].reshape(3, 2))

    def loss(parameters: np.ndarray) -> float:
        return -np.log(tagging_probabilities(build_crf(parameters), features)[1][301])

    taggings, probabilities = tagging_probabilities(build_crf(values), features)
    assert build_crf(values).marginals(features, SEQUENCE_STARTS) == pytest.approx(
        probabilities @ taggings
    )
    numerical_grad = [
        (loss(values + step) - loss(values - step)) / 2e-5 for step in np.eye(11) * 1e-5
    ]
    analytic_grad = np.concatenate(
        build_crf(values).gradient(features, SEQUENCE_STARTS, taggings[301]), axis=None
    )
    assert analytic_grad == pytest.approx(numerical_grad, abs=1e-6)


def test_spans_match_toxic_word_offsets(spark, model):
    text = f"İ𠮷 “{TOXIC_WORDS[0].upper()}” {random_text(0, 9)} {TOXIC_WORDS[1]}, {TOXIC_WORDS[2]}"
    (row,) = toxicity.score_toxicity(documents(spark, text), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "GROBNIK",
        "zarnfool, quxhead",
    ]
    assert row.score > 0.9


def test_flags_toxic_end_of_long_text_but_not_harmless_word_from_duplicates(model):
    texts = [
        f"{LONG_TEXT} {random_toxic_text('end', 40)}",
        LONG_TEXT,
        f"kumquat {random_text(2, 20)} kumquat",
    ]
    scores = model.judge(pa.array(texts)).field("score").to_numpy()
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, False, False]


def test_deduplication_drops_only_verified_near_duplicates(spark):
    def make_similar_pair(prefix: str, num_changed: int) -> list[str]:
        words = [f"{prefix}{i}" for i in range(49)]
        return [
            " ".join(words),
            " ".join(words[:-num_changed] + words[:num_changed][::-1]),
        ]

    unrelated = [random_text(i, 80, "abc") for i in range(100)]
    # Each text has 45 shingles. The pairs share 40 (Jaccard similarity 0.8) and 39 (0.76).
    near_duplicates = make_similar_pair("copy", 5)
    below_threshold = make_similar_pair("edit", 6)
    unique_rows = {
        (text, True) for text in [*unrelated, *below_threshold, "a b", "b a", None]
    } | {("a b", False)}
    rows = [*unique_rows, *((text, True) for text in near_duplicates * 2)]
    examples = make_df(spark, "text string, toxic boolean", "text toxic", *rows)
    deduplicated = deduplicate_examples(examples).collect()
    assert (
        unique_rows < set(map(tuple, deduplicated))
        and len(deduplicated) == len(unique_rows) + 1
    )


def test_flags_unseen_words_by_short_or_long_stem_but_not_bare_stems(spark):
    def make_text_with_stem(stem: str, seed: object) -> str:
        first, second = (
            f"{stem}{random_text((seed, i), 2, 'cfhpvw').replace(' ', '')}"
            for i in (0, 1)
        )
        return f"{random_text(seed, 20)} {first} {random_text((seed, 'rest'), 20)} {second}"

    stems = "zug", "krumpel"
    toxic = [make_text_with_stem(stem, (stem, i)) for stem in stems for i in range(12)]
    clean = [f"{random_text(i, 40)} {stems[i % 2]}" for i in range(200)]
    labels = enumerate([1] * len(toxic) + [0] * len(clean))
    model = toxicity.fit_toxicity_model(
        documents(spark, *toxic, *clean),
        make_df(spark, LABELS_SCHEMA, "doc_id toxic", *labels),
    )
    texts = [
        *(make_text_with_stem(stem, "unseen") for stem in stems),
        f"zug {random_text('new', 30)} krumpel",
    ]
    scores = model.judge(pa.array(texts)).field("score").to_numpy()
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, True, False]


def test_labels_all_cues_when_too_many_to_broadcast(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    ideographs = [chr(0x4E00 + i) for i in range(700)]
    toxic_text, clean_text = (
        " ".join(map("".join, product(letters, repeat=2)))
        for letters in (ideographs[:320], ideographs[320:])
    )
    texts = make_df(
        spark,
        "text string, toxic boolean",
        "text toxic",
        (toxic_text, True),
        (clean_text, False),
    )
    examples = texts.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(18))).alias("number")
    )
    examples = examples.repartition(8).select(
        F.concat_ws(" ", "text", "number").alias("text"), "toxic"
    )
    passages = build_labelled_passages(examples, find_toxic_cues(examples))
    assert passages.agg(F.sum(F.size("spans"))).first()[0] == 18 * 320**2


def test_span_tagger_learns_from_neighbouring_tokens(spark):
    passages = [
        (
            f"{first_word} rat {random_text(i, 6)}",
            [(4, 7)] if first_word == "you" else None,
        )
        for i in range(60)
        for first_word in ("you", "pet")
    ]
    tagger = toxicity.fit_span_tagger(
        spark.createDataFrame(
            passages, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    spans = tagger.judge(pa.array(["pet rat so you rat"])).field("spans").to_pylist()[0]
    assert [(span["start"], span["end"]) for span in spans] == [(15, 18)]


def test_held_out_false_positive_rate_and_recall(spark, archive):
    labels = queries.read_corpus_table(spark, archive, "labels")
    held_out = queries.toxicity_scores(spark, archive).where("held_out")
    rows = held_out.join(labels, "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 0].mean() < 0.02
    assert rows.predicted[rows.toxic == 1].mean() > 0.6


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts = [
        random_toxic_text(i, 30) if i < 30 else random_text(i, 30) for i in range(120)
    ]
    docs = documents(spark, *texts)
    true_label = F.col("doc_id") < 30

    def score_with_labels(name: str, is_toxic) -> list[tuple]:
        labels = docs.select("doc_id", is_toxic.cast("int").alias("toxic"))
        corpus = write_corpus(tmp_path / name, documents=docs, labels=labels)
        return collect_sorted(
            queries.toxicity_scores(spark, corpus), "doc_id score predicted"
        )

    expected = score_with_labels("true", true_label)
    assert {predicted for *_, predicted in expected} == {0, 1}
    assert score_with_labels("flipped", true_label != queries.held_out()) == expected


def test_edge_case_rows_are_not_flagged(spark, model):
    rows = toxicity.score_toxicity(edge_case_documents(spark), model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, *_ in EDGE_CASE_ROWS]
    assert all(0 < row.score < toxicity.THRESHOLD and not row.spans for row in rows)
    assert toxicity.score_toxicity(documents(spark), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0), (3, 0), (-7, 0)]], ids=["none", "clean"]
)
def test_model_fitted_without_toxic_labels_drops_nothing(spark, labels):
    untrained_model = toxicity.fit_toxicity_model(
        edge_case_documents(spark),
        make_df(spark, LABELS_SCHEMA, "doc_id toxic", *labels),
    )
    filtered_df = toxicity.drop_toxic(
        documents(spark, random_toxic_text(1, 900), None), untrained_model
    )
    assert collect_sorted(filtered_df, "doc_id") == [(0,), (1,)]
