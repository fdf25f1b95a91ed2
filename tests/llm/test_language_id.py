import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import make_df, collect_sorted
from velotally.llm import language_id, queries

ALPHABETS = {"xx": "abdeilmnost", "yy": "aeikpruvyz", "zz": "абвгде𠮷"}
TRAINING_ROWS = [
    (doc_id, random_text((lang, doc_id), 30, letters), lang)
    for lang, letters in ALPHABETS.items()
    for doc_id in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "none"), (91, "12 !", "none"), (92, "abc", None)]
    return language_id.fit_language_model(
        make_df(
            spark, DOCUMENTS_SCHEMA, "doc_id text lang", *TRAINING_ROWS, *invalid_rows
        )
    )


def test_feature_dot_products_count_shared_ngrams_of_all_lengths():
    texts = ["Banana!", "an ÄNA nab", "𠮷a"]
    padded = [f"   {text.lower().replace('!', ' ')}   " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text))}
        for text in padded
    ]
    features = language_id.extract_ngram_features(pa.array(texts), 3).astype(int)
    assert (features @ features.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    test_texts = [random_text(seed, 12, "abdeikp") for seed in range(6)]
    features = language_id.extract_ngram_features(
        pa.array([text for _, text, _ in TRAINING_ROWS] + test_texts), 4
    )
    x_train, x_test = np.split(
        features / np.sqrt(features.sum(axis=1))[:, None], [len(TRAINING_ROWS)]
    )
    targets = np.array(
        [[lang == name for name in ALPHABETS] for *_, lang in TRAINING_ROWS], float
    )
    expected_scores = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.01 * np.eye(len(x_train)), targets)
    )
    languages, scores = model.predict(pa.array(test_texts))
    assert languages.tolist() == [
        list(ALPHABETS)[best] for best in expected_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(expected_scores.max(axis=1), abs=1e-3)


def test_held_out_accuracy(spark, archive):
    docs = queries.read_corpus_table(spark, archive, "documents")
    rows = queries.document_languages(spark, archive).join(docs, "doc_id").toPandas()
    assert len(rows) == docs.count() and rows.score.between(0, 1).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.99


def test_edge_case_rows(spark, model):
    predictions = language_id.identify_languages(
        edge_case_documents(spark), model
    ).collect()
    for (doc_id, text, *_), row in zip(EDGE_CASE_ROWS, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row.doc_id == doc_id
            and (row.lang_pred != "und") == (row.score > 0) == has_letter
        )
    assert language_id.identify_languages(documents(spark), model).isEmpty()
    assert language_id.fit_language_model(edge_case_documents(spark)).languages == (
        "xx",
    )


def test_long_text_is_not_truncated(model):
    text = "1 " * 500_000 + random_text("end", 20, ALPHABETS["zz"])
    assert model.predict(pa.array([text]))[0].tolist() == ["zz"]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = language_id.fit_language_model(documents(spark))
    predictions_df = language_id.identify_languages(
        documents(spark, "abc"), untrained_model
    )
    assert collect_sorted(predictions_df) == [(0, "und", 0)]


def test_distinguishes_300_languages(spark):
    scripts = {
        f"l{i:03}": [chr(0x4E00 + 3 * i + k) for k in range(3)] for i in range(300)
    }
    rows = [
        (doc_id, random_text((lang, doc_id), 12, letters), lang)
        for lang, letters in scripts.items()
        for doc_id in range(3)
    ]
    model = language_id.fit_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, "doc_id text lang", *rows)
    )
    test_texts = pa.array(
        [random_text(lang, 12, letters) for lang, letters in scripts.items()]
    )
    assert model.predict(test_texts)[0].tolist() == list(scripts)


def test_ties_are_broken_by_language_sort_order(spark):
    same_text_df = make_df(
        spark, DOCUMENTS_SCHEMA, "doc_id lang", (1, "zz"), (2, "aa"), text="same words"
    )
    model = language_id.fit_language_model(same_text_df)
    assert model.predict(pa.array(["same words"]))[0].tolist() == ["aa"]
