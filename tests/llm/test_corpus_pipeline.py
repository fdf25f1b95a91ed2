from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    random_toxic_text,
    edge_case_documents,
    random_text,
)
from tests.support import make_df, collect_sorted

LEAKED_TEXT = random_text("leak", 14)
CLEAN_TEXTS = [random_text(("clean", number), 80) for number in range(150)]
TOXIC_TEXTS = [random_toxic_text(number, 80) for number in range(40)]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS,
        *TOXIC_TEXTS,
        CLEAN_TEXTS[3],
        CLEAN_TEXTS[4].upper(),
        f"{random_text('host', 50)}. {LEAKED_TEXT.title()}!",
    ]
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    labels = [(doc_id, int(text in TOXIC_TEXTS)) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": make_df(spark, DOCUMENTS_SCHEMA, "doc_id text source", *rows),
        "labels": make_df(spark, "doc_id long, toxic int", "doc_id toxic", *labels),
        "benchmark": make_df(
            spark, "item_id long, text string", "item_id text", (1, LEAKED_TEXT)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_outputs_only_clean_documents_mixed_by_source_weight(spark, corpus):
    rows = collect_sorted(
        corpus_pipeline.run(spark, corpus), "doc_id text source shard"
    )
    assert all(
        text == CLEAN_TEXTS[doc_id] and shard == "h" for doc_id, text, _, shard in rows
    )
    # Expect a 5:2:1 split of 150 equally sized documents.
    assert Counter(source for _, _, source, _ in rows) in (
        {"a": 94, "b": 37, "c": 19},
        {"a": 94, "b": 38, "c": 19},
    )


@pytest.mark.parametrize(
    ("name", "text"), [("toxicity", TOXIC_TEXTS[0]), ("decontamination", LEAKED_TEXT)]
)
def test_filter_drops_flagged_rows_and_keeps_edge_case_rows(spark, corpus, name, text):
    flagged_rows = [(doc_id, text, None, None) for doc_id in (1, None, 8, 8)]
    docs = edge_case_documents(spark, EDGE_CASE_ROWS + flagged_rows)
    filtered = STAGES[name](spark, docs, corpus)
    assert filtered.dtypes == docs.dtypes and collect_sorted(
        filtered
    ) == collect_sorted(edge_case_documents(spark))


def test_near_dedup_keeps_one_edge_case_row_per_group(spark, corpus):
    deduplicated = STAGES["near_dedup"](spark, edge_case_documents(spark), corpus)
    expected = [EDGE_CASE_ROWS[index] for index in (0, 2, 3, 6, 8, 9)]
    assert collect_sorted(deduplicated) == collect_sorted(
        edge_case_documents(spark, expected)
    )


def test_mixing_outputs_up_to_three_copies_of_each_edge_case_row(spark, corpus):
    docs = edge_case_documents(spark)
    mixed = STAGES["mixing"](spark, docs, corpus)
    assert mixed.dtypes == docs.dtypes
    assert Counter(collect_sorted(mixed)) <= Counter(collect_sorted(docs) * 3)
    is_small_source = "source IS DISTINCT FROM 'web'"
    assert Counter(collect_sorted(mixed.filter(is_small_source))) == Counter(
        collect_sorted(docs.filter(is_small_source)) * 3
    )


def test_sharding_assigns_a_shard_to_every_edge_case_row(spark, corpus):
    docs = edge_case_documents(spark)
    sharded = STAGES["sharding"](spark, docs, corpus)
    assert collect_sorted(sharded.drop("n_bytes", "shard")) == collect_sorted(docs)
    assert set(collect_sorted(sharded, "shard")) == {("h",)}


def test_only_the_previous_stage_output_stays_materialized(spark, corpus, monkeypatch):
    input_paths, exists_by_stage = [], []

    def spy_stage(spark, docs, sf_dir):
        input_paths.append(Path(unquote(urlparse(docs.inputFiles()[0]).path)))
        exists_by_stage.append([path.exists() for path in input_paths[1:]])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("look", spy_stage)] * 4)
    assert (
        corpus_pipeline.run(spark, corpus).count()
        == len(CLEAN_TEXTS) + len(TOXIC_TEXTS) + 3
    )
    assert (
        exists_by_stage == [[], [True], [False, True], [False, False, True]]
        and input_paths[0].exists()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus, name):
    docs = edge_case_documents(spark, [])
    result = STAGES[name](spark, docs, corpus)
    assert result.columns[: len(docs.columns)] == docs.columns and result.isEmpty()
