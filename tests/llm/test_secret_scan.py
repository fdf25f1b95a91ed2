"""All credentials here are random characters, made up for the tests."""

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise, product
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    uses_python_udf,
    write_corpus,
)
from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    make_df,
    get_physical_plan,
    collect_sorted,
)
from velotally.llm import queries, secret_scan
from velotally.llm.forest import fit_random_forest

FINDINGS_SCHEMA = (
    "token string, before string, after string, path string, is_secret boolean"
)
DICTIONARY = ["your", "key", "here", "insert", "token", "example"]


def random_token(seed: object) -> str:
    return "".join(random.Random(str(seed)).choices(ascii_letters + digits, k=20))


def findings(spark, *rows):
    return make_df(spark, FINDINGS_SCHEMA, "token before path is_secret", *rows)


def make_words_df(spark, words):
    return make_df(spark, "word string", "word", *zip(words))


def reference_probability(model, token: str, contexts: dict[str, list[str]]) -> float:
    """Compute the token's features in plain Python and average the predictions of all trees."""
    covered_positions = {
        start + offset
        for word in DICTIONARY
        for start in range(len(token))
        if token.lower().startswith(word, start)
        for offset in range(len(word))
    }
    counts = [
        len(
            list(
                groupby(
                    token, lambda char: (char.islower(), char.isupper(), char.isdigit())
                )
            )
        ),
        sum(left == right for left, right in pairwise(token)),
        sum(map(str.isdigit, token)),
        sum(map(str.isupper, token)),
        len(token) - sum(map(str.isalnum, token)),
        len(covered_positions),
    ]
    features = [math.log(len(token)), *(count / len(token) for count in counts)]
    for context, words in contexts.items():
        weights = [
            0.0,
            *(model.features.cues[context].get(word, 0.0) for word in words),
        ]
        features += [max(weights), min(weights)]
    features = [
        float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in features
    ]

    def predict_tree(tree: list, node_index: int = 0) -> float:
        node = tree[node_index]
        if node.get("feature") is None:
            return node["share"]
        return predict_tree(
            tree, 2 * node_index + 1 + (features[node["feature"]] > node["threshold"])
        )

    return sum(map(predict_tree, model.forest.trees)) / len(model.forest.trees)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where each false positive differs from the secrets only in context, path or token."""
    rng = random.Random(1)
    rows = [(None, "", "", True), ("", "", "", True), ("x", "", "", None)]
    for seed in range(60):
        rows += [
            (random_token(seed), "api_key = ", "src/app.py", True),
            (random_token(-seed), "apiKey: ", None, True),
            (random_token(seed), "commit ", "src/app.py", False),
            (random_token(seed), "api_key = ", "tests/fixtures/app.py", False),
            ("_".join(rng.choices(DICTIONARY, k=4)), "api_key = ", "src/app.py", False),
        ]
    dictionary = make_words_df(spark, DICTIONARY)
    return secret_scan.fit_secret_model(
        findings(spark, *rows), dictionary, n_trees=12, depth=4
    )


def test_forest_learns_feature_interaction_regardless_of_partitioning(spark):
    rng = random.Random(2)
    points = [[rng.randrange(10) / 1 for _ in range(4)] for _ in range(1500)]
    rows = [(point, point[0] > 2 and point[1] < 6 or point[2] > 8) for point in points]
    schema = "features array<double>, label boolean"
    train_df = make_df(spark, schema, "features label", *rows[300:])
    test_df = make_df(spark, schema, "features label", *rows[:300])
    forest = fit_random_forest(train_df, n_trees=24, depth=4)
    is_correct = (forest.probability(F.col("features")) >= 0.5) == F.col("label")
    assert test_df.filter(is_correct).count() > 285
    assert fit_random_forest(train_df.repartition(5), n_trees=24, depth=4) == forest


def test_coverage_counts_characters_in_any_dictionary_word(spark):
    tokens_df = make_df(
        spark, "token string", "token", ("YourKey_9z",), ("insertoken",), ("ke-y",)
    )
    features = secret_scan.FeatureSet(make_words_df(spark, DICTIONARY), {})
    coverage_df = features.with_coverage(
        tokens_df.select(F.struct("token").alias("finding"))
    )
    assert collect_sorted(coverage_df) == [
        (("YourKey_9z",), 0.7),
        (("insertoken",), 1),
        (("ke-y",), 0),
    ]


def test_token_classification_matches_reference_implementation(spark, model):
    rng, rows, expected = random.Random(3), [], []
    prefix_words = {
        "commit ": ["commit"],
        "api_key = ": ["api", "key"],
        "apiKey: ": ["api", "key"],
    }
    for doc_id in range(40):
        path = rng.choice(["src/app.py", "tests/fixtures/a.py", None])
        text, redacted, doc_findings = "", "", []
        for prefix in rng.choices(list(prefix_words), k=rng.randrange(5)):
            token = rng.choice(
                [random_token(rng.random()), "_".join(rng.choices(DICTIONARY, k=5))]
            )
            contexts = {
                "path": re.findall("[a-z]+", path or ""),
                "before": prefix_words[prefix],
                "after": [],
            }
            probability = reference_probability(model, token, contexts)
            start = len(text + prefix)
            is_secret = round(probability, 6) >= secret_scan.THRESHOLD
            doc_findings.append(
                (
                    start,
                    start + len(token),
                    pytest.approx(probability, abs=1e-6),
                    is_secret,
                )
            )
            text += f"{prefix}{token}\n"
            redacted += f"{prefix}{secret_scan.MASK if is_secret else token}\n"
        rows.append((doc_id, text, path))
        expected.append(
            (doc_id, redacted.count(secret_scan.MASK), doc_findings, redacted)
        )
    scanned_df = secret_scan.scan_secrets(
        make_df(spark, DOCUMENTS_SCHEMA, "doc_id text source", *rows), model
    )
    assert collect_sorted(scanned_df) == expected
    assert {
        finding[-1] for _, _, doc_findings, _ in expected for finding in doc_findings
    } == {True, False}


def test_only_true_secrets_are_masked(spark, model):
    secret = random_token("secret")
    revision = random_token("revision")
    text = f'𠮷 commit {revision}\nAPI_KEY="{secret}"\napi_key: insert_your_token_here'
    rows = (1, text, "src/main.py"), (2, text, "tests/fixtures/a.py")
    scanned_df = secret_scan.scan_secrets(
        make_df(spark, DOCUMENTS_SCHEMA, "doc_id text source", *rows), model
    )
    source_row, fixture_row = sorted(scanned_df.collect())
    assert [
        (text[finding.start : finding.end], finding.is_secret)
        for finding in source_row.findings
    ] == [(revision, False), (secret, True), ("insert_your_token_here", False)]
    assert (source_row.n_secrets, source_row.redacted) == (
        1,
        text.replace(secret, secret_scan.MASK),
    )
    assert (fixture_row.n_secrets, fixture_row.redacted) == (0, text)


def test_values_are_fully_masked_regardless_of_punctuation_and_whitespace(spark):
    train_df = findings(spark, ("x", "", "", True))
    always_secret_model = secret_scan.fit_secret_model(
        train_df, make_words_df(spark, []), 1, 1
    )
    cases = [
        ('password = "{}"', "P@ssw0rd!2024xQ"),
        ('𠮷 password="{}", next', "Xk29fLq8@Zt71mWp3"),
        ("pwd:\t'{}' # note", 'a=b:c,d; "e" \\\' f'),
        ('key = """{}"""', f"{random_token(1)}\n{random_token(2)}"),
        ('blob = "{}"', "a@ " * 5000),
        ("password =\t{}", "Xk29fLq8"),
        ("password={}", "P@ssw0rd!2024xQ"),
        ("u=me;password={};port=1", "Xk29fLq8@Zt71mWp3"),
        ("pwd: {}, next", "a,b;c'd:e"),
        (
            "--BEGIN PRIVATE KEY-----\r\n{}\r\n-----END",
            f"{random_token(1)}\r\n{random_token(2)}\r\nAb3==",
        ),
        ("password:" + " " * 80 + "{}\n", "Xk29fLq8"),
    ]
    docs = documents(spark, *(template.format(value) for template, value in cases))
    assert [
        row.redacted
        for row in sorted(secret_scan.scan_secrets(docs, always_secret_model).collect())
    ] == [template.format(secret_scan.MASK) for template, _ in cases]


def test_secrets_inside_quoted_values_are_fully_masked(spark, model):
    docs = documents(
        spark,
        f'api_key = "{random_token(1)}@your key"',
        f'commit: "insert api_key={random_token(2)} here"',
    )
    scanned_df = secret_scan.scan_secrets(
        docs.withColumn("source", F.lit("src/app.py")), model
    )
    leading, nested = (row.redacted for row in sorted(scanned_df.collect()))
    assert (
        leading == f'api_key = "{secret_scan.MASK}"' and random_token(2) not in nested
    )


def test_detects_secret_after_thousands_of_candidates_and_a_huge_token(spark, model):
    commit_log = "".join(f"commit {random_token(seed)}\n" for seed in range(3000))
    text = f"{commit_log}commit {random_token('blob') * 10_000}\napi_key = {random_token('last')}"
    docs = documents(spark, text).withColumn("source", F.lit("src/app.py"))
    row = secret_scan.scan_secrets(docs, model).first()
    assert (len(row.findings), row.n_secrets) == (3002, 1)
    assert (row.findings[-1].start, row.findings[-1].end) == (len(text) - 20, len(text))


def test_edge_case_rows_are_unchanged(spark, model):
    scanned_df = secret_scan.scan_secrets(edge_case_documents(spark), model)
    assert collect_sorted(scanned_df) == sort_rows(
        (doc_id, 0, [], text) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert secret_scan.scan_secrets(documents(spark), model).isEmpty()


def test_dictionary_contains_most_frequent_words(spark):
    docs = documents(
        spark, "The cat, the CAT; a dog", None, "the extraordinarily extraordinarily"
    )
    assert collect_sorted(secret_scan.build_corpus_dictionary(docs, 2)) == [
        ("cat",),
        ("the",),
    ]


def test_coverage_includes_repeated_words_but_not_substrings_of_duplicated_keys(spark):
    common_words = " ".join(map("".join, product("abcdefg", repeat=4)))
    docs = documents(spark, *[common_words] * 3, *["zulu lump 7qrstuv7"] * 2, "once")
    dictionary = secret_scan.build_corpus_dictionary(docs)
    assert dictionary.count() == 7**4 + 2
    expected = {"ZuLump_9": 0.75, "7qrstuv7": 0, "once": 0, "gggg": 1}
    tokens_df = make_df(spark, "token string", "token", *zip(expected))
    features = secret_scan.FeatureSet(dictionary, {})
    coverage_df = features.with_coverage(
        tokens_df.select(F.struct("token").alias("finding"))
    )
    assert dict(coverage_df.select("finding.token", "coverage").collect()) == expected


def test_rows_with_duplicate_ids_are_classified_by_their_own_path(spark, model):
    text = f'API_KEY="{random_token(1)}"\napi_key: insert_your_token_here'
    paths = "src/app.py", "src/app.py", "tests/fixtures/a.py", None
    docs = edge_case_documents(
        spark, [*EDGE_CASE_ROWS, *((1, text, "xx", path) for path in paths)]
    )
    scanned_df = secret_scan.scan_secrets(docs, model).filter(F.size("findings") > 0)
    assert collect_sorted(scanned_df, "doc_id n_secrets") == [
        (1, 0),
        (1, 1),
        (1, 1),
        (1, 1),
    ]


def test_texts_without_candidates_are_not_shuffled(spark, model):
    with configured(spark, NO_BROADCAST_CONF):
        scanned_df = secret_scan.scan_secrets(
            documents(spark, "plain", random_token(1)), model
        )
        plan_tree = get_physical_plan(scanned_df).partition("\n\n")[0]
    bypass_branch = plan_tree[plan_tree.rindex("\n   +- ") :]
    assert (
        "Scan" in bypass_branch
        and "Exchange" not in bypass_branch
        and not uses_python_udf(scanned_df)
    )


def test_no_secrets_are_flagged_without_training_findings(spark, tmp_path):
    corpus = write_corpus(tmp_path, documents=documents(spark, random_token(1)))
    scanned_df = queries.document_secrets(spark, corpus, findings(spark))
    assert collect_sorted(scanned_df) == [(0, 0, [(0, 20, 0, False)], random_token(1))]
