"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts *candidates*: long unbroken tokens and values assigned to a name. Most
are long words, checksums, ids or placeholders. The forest classifies them using their length,
character transitions, dictionary coverage, file path and surrounding words (following Saha et al.,
2020). The dictionary remains a DataFrame that the candidates are joined against.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.expressions import nested_literal, let, find_all, offsets
from velotally.llm.forest import RandomForest, fit_random_forest
from velotally.operators.joins import materialize_lookup
from velotally.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_scope,
)

THRESHOLD = 0.5
MASK = "[SECRET]"
MAX_FINDINGS = 10_000
MIN_WORD_COUNT = 2

# 16 or more consecutive base64 or URL-safe characters, with optional padding.
_LONG_TOKEN_PATTERN = r"""(?<![\w+/-])[\w+/-]{16,}(?:==?(?![\w"']))?"""
# Optional whitespace and opening quote between "=" or ":" and a value.
_VALUE_PREFIX_PATTERN = r"""\h*+["']?"""
# Six or more characters after "=" or ":", up to a delimiter, unless they start a path.
_ASSIGNED_VALUE_PATTERN = (
    rf"""(?<=[=:]){_VALUE_PREFIX_PATTERN}[^\s"',;@=:/][^\s"',;@=:]{{5,}}"""
)
CANDIDATE_PATTERN = (
    f"(?<!\\w)(?:{_ASSIGNED_VALUE_PATTERN}(?:==?(?!\\w))?|{_LONG_TOKEN_PATTERN})"
)
# An unquoted value of any characters, up to whitespace, closing punctuation or the next assignment.
_UNQUOTED_VALUE_PATTERN = (
    r"""(?<=[=:])\h*+(?!["'/=:])(?:(?![;,&]\w++[=:]|["',;]{1,4}(?!\S))\S){6,}+"""
)
# The full body of a private key, including a short final line.
_PRIVATE_KEY_PATTERN = r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[\w+/=\s]*[\w+/=]"
# "=" or ":" and an opening quote. The quoted value (group 2) and the trailing context (group 3)
# are captured in a lookahead, so assignments nested inside the value are matched too.
_QUOTED_VALUE_PATTERN = (
    r"""(?s)[=:]\h*+("{3}|'{3}|["'])(?=((?:\\.|(?!\1).){6,}+)(\1.{0,48}))"""
)
_WHOLE_VALUE_PATTERN = "|".join(
    [_UNQUOTED_VALUE_PATTERN, _PRIVATE_KEY_PATTERN, _QUOTED_VALUE_PATTERN]
)

_CONTEXT_CHARS = 48
_SHORTEST_WORD, _LONGEST_WORD = 3, 10
_CHAR_CLASS_RUN_PATTERN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
# A path or context word must appear in at least this many labelled findings to get a weight.
_MIN_CONTEXT_WORD_FINDINGS = 5


@dataclass(frozen=True)
class FeatureSet:
    """Feature extractor for findings: structs of ``token``, ``before``, ``after`` and ``path``.

    Attributes:
        dictionary: A DataFrame of any size with a ``word`` column.
        cues: Per-word log-odds of a secret for each context (``path``, ``before`` and ``after``).
    """

    dictionary: DataFrame
    cues: Mapping[str, Mapping[str, float]]

    def of(self, finding: Column, coverage: Column) -> Column:
        """Build the feature vector, rounded to two decimals, from a finding and its coverage."""
        token = finding["token"]

        def match_ratio(pattern: str) -> Column:
            return F.regexp_count(token, F.lit(pattern)) / F.length(token)

        values = [
            F.log(F.length(token)),
            *map(
                match_ratio,
                (
                    _CHAR_CLASS_RUN_PATTERN,
                    r"(.)(?=\1)",
                    "[0-9]",
                    "[A-Z]",
                    "[^a-zA-Z0-9]",
                ),
            ),
            coverage,
        ]
        for context, words in _extract_context_words(finding).items():
            weights = _lookup_word_weights(words, self.cues[context])
            values += [F.array_max(weights), F.array_min(weights)]
        return F.transform(F.array(*values), lambda value: F.round(value, 2))

    def with_coverage(self, rows: DataFrame) -> DataFrame:
        """Add ``coverage``: the fraction of each ``finding``'s token covered by dictionary words."""
        token = F.col("finding.token")
        positions = F.sequence("at", F.col("at") + F.length("word") - 1)
        covered_counts = (
            rows.select(_sha256_digest(token).alias("digest"), token)
            .distinct()
            .select(
                "digest",
                F.posexplode(_extract_letter_lookaheads(F.col("token"))).alias(
                    "at", "ahead"
                ),
            )
            .filter(F.length("ahead") >= _SHORTEST_WORD)
            .withColumn(
                "word", F.explode(F.array_distinct(_list_prefixes(F.col("ahead"))))
            )
            .join(self.dictionary, "word", "left_semi")
            .select("digest", F.explode(positions).alias("place"))
            .groupBy("digest")
            .agg(F.count_distinct("place").alias("covered"))
        )
        coverage = F.coalesce("covered", F.lit(0)) / F.length(token)
        return (
            rows.withColumn("digest", _sha256_digest(token))
            .join(materialize_lookup(covered_counts), "digest", "left")
            .select(*rows.columns, coverage.alias("coverage"))
        )


@dataclass(frozen=True)
class SecretModel:
    """A fitted classifier for secret candidates."""

    features: FeatureSet
    forest: RandomForest

    def probability(self, finding: Column, coverage: Column) -> Column:
        """Return the probability that a finding is a secret, given its dictionary coverage."""
        return self.forest.probability(self.features.of(finding, coverage))


def build_corpus_dictionary(
    docs: DataFrame, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Return each lowercased ``word`` of 3 to 10 ASCII letters seen at least ``min_count`` times.

    Letter runs adjacent to a digit are excluded; otherwise, repeated copies of a leaked key would
    add its fragments to the dictionary and make it look like ordinary text.
    """
    pattern = (
        f"(?<![A-Za-z0-9])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![A-Za-z0-9])"
    )
    words = docs.select(F.explode(find_all(F.col("text"), pattern)).alias("word"))
    counts = words.groupBy(F.lower("word").alias("word")).count()
    return materialize(counts.filter(F.col("count") >= min_count).select("word"))


def fit_secret_model(
    findings: DataFrame,
    dictionary: DataFrame,
    max_findings: int = MAX_FINDINGS,
    n_trees: int = 24,
    depth: int = 7,
) -> SecretModel:
    """Train on labelled findings: ``token``, the text ``before`` and ``after`` it, ``path`` and
    ``is_secret``.

    At most ``max_findings`` rows are sampled, by hash. Rows without a token or label are ignored,
    and a null context is treated as empty. With no training data, the model predicts no secrets.
    """
    finding = F.struct("token", "before", "after", "path").alias("finding")
    valid_findings = findings.filter(
        (F.length("token") > 0) & F.col("is_secret").isNotNull()
    )
    labelled = valid_findings.select(
        finding, F.col("is_secret").cast("boolean").alias("label")
    )
    with scratch_scope():
        selected = labelled.orderBy(F.xxhash64("finding", "label")).limit(max_findings)
        n_partitions = findings.sparkSession.sparkContext.defaultParallelism
        sample = materialize(selected.repartition(n_partitions))
        features = FeatureSet(dictionary, _fit_context_log_odds(sample))
        examples = features.with_coverage(sample).select(
            features.of(F.col("finding"), F.col("coverage")).alias("features"), "label"
        )
        return SecretModel(features, fit_random_forest(examples, n_trees, depth))


def extract_candidates(text: Column, path: Column) -> Column:
    """Return an array of candidate findings, each with a 0-based ``start`` offset in code points.

    Full values and private keys are included, as well as the tokens and assignments inside them.
    """
    unquoted = _extract_pattern_candidates(
        text, path, f"{_UNQUOTED_VALUE_PATTERN}|{_PRIVATE_KEY_PATTERN}"
    )
    full_values = F.when(
        _may_contain_values(text),
        F.concat(unquoted, _extract_quoted_candidates(text, path)),
    )
    return F.concat(
        _extract_pattern_candidates(text, path, CANDIDATE_PATTERN),
        full_values.otherwise(F.array()),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Scan each document's full text for secrets, reading its file path from ``path_col``.

    Returns ``doc_id``, ``n_secrets``, the ``redacted`` text, and all candidates as ``findings``
    with ``start``, exclusive ``end``, ``probability`` and ``is_secret``. Findings never include the
    secret text. A full value is also flagged if its first token is a secret, and nested secrets
    share one mask. Null or empty texts have no findings and are returned unchanged; a null path is
    treated as empty.
    """

    def score_finding(finding: Column, coverage: Column) -> Column:
        return F.struct(
            finding["start"].alias("start"),
            (finding["start"] + F.length(finding["token"])).alias("end"),
            F.round(model.probability(finding, coverage), 6).alias("probability"),
        )

    text = F.col("text")
    path = F.col(path_col).cast("string")
    features = model.features
    candidates = extract_candidates(text, path)

    def build_report(rows: DataFrame, spans: Column) -> DataFrame:
        secrets = F.filter("findings", lambda finding: finding["is_secret"])
        return rows.select(
            "doc_id", "text", _classify_spans(spans, threshold).alias("findings")
        ).select(
            "doc_id",
            F.size(secrets).cast("long").alias("n_secrets"),
            "findings",
            F.when(F.size(secrets) > 0, _redact_secrets(text, secrets))
            .otherwise(text)
            .alias("redacted"),
        )

    # Only documents with a candidate go through the dictionary join, each keyed by a unique row id.
    has_value = _may_contain_values(text) & text.rlike(_WHOLE_VALUE_PATTERN)
    has_candidate = F.coalesce(text.rlike(CANDIDATE_PATTERN) | has_value, F.lit(False))
    row_id = F.monotonically_increasing_id().alias("row")
    extracted = docs.filter(has_candidate).select(
        row_id, "doc_id", "text", candidates.alias("found")
    )
    candidate_docs = materialize(extracted)

    def score_candidates() -> DataFrame:
        findings = features.with_coverage(
            candidate_docs.select("row", F.explode("found").alias("finding"))
        )
        spans = findings.select(
            "row", score_finding(F.col("finding"), F.col("coverage")).alias("span")
        )
        return spans.groupBy("row").agg(F.collect_set("span").alias("spans"))

    joined = candidate_docs.drop("found").join(
        materialize_and_clean_up(docs.sparkSession, score_candidates), "row"
    )
    empty_spans = F.array().cast(joined.schema["spans"].dataType)
    return build_report(joined, F.col("spans")).union(
        build_report(docs.filter(~has_candidate), empty_spans)
    )


def _may_contain_values(text: Column) -> Column:
    """Prefilter with a cheap substring check so that most prose skips the full-value regexes."""
    return text.contains("=") | text.contains(":") | text.contains("PRIVATE KEY")


def _sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _extract_letter_lookaheads(token: Column) -> Column:
    return find_all(F.lower(token), f"(?=([a-z]{{0,{_LONGEST_WORD}}})).", 1)


def _list_prefixes(letters: Column) -> Column:
    lengths = F.sequence(F.lit(_SHORTEST_WORD), F.lit(_LONGEST_WORD))
    return F.transform(lengths, lambda length: F.left(letters, length))


def _build_finding(
    token: Column, before: Column, after: Column, path: Column, start: Column
) -> Column:
    return F.struct(
        token.alias("token"),
        F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left(after, F.lit(_CONTEXT_CHARS)).alias("after"),
        path.alias("path"),
        start.alias("start"),
    )


def _map_matches(text: Column, pattern: str, match_fn: Callable[..., Column]) -> Column:
    """Apply ``match_fn`` to each match, the unmatched text before and after it, and its end offset."""

    def map_with_context(matches: Column, gaps: Column) -> Column:
        # Each gap starts after the previous gap and the match between them.
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            offsets(lengths),
            lambda gap_starts: F.transform(
                matches,
                lambda match, i: match_fn(
                    match, gaps[i], gaps[i + 1], gap_starts[i + 1]
                ),
            ),
        )

    def map_if_nonempty(matches: Column) -> Column:
        mapped = let(
            F.split(text, pattern), lambda gaps: map_with_context(matches, gaps)
        )
        return F.when(F.size(matches) > 0, mapped).otherwise(F.array())

    return let(find_all(text, pattern), map_if_nonempty)


def _extract_pattern_candidates(text: Column, path: Column, pattern: str) -> Column:
    def to_finding(match: Column, before: Column, after: Column, end: Column) -> Column:
        prefix = F.regexp_extract(match, f"^{_VALUE_PREFIX_PATTERN}", 0)
        token = F.substr(match, F.length(prefix) + 1)
        return _build_finding(
            token,
            F.concat(before, _strip_blanks(prefix)),
            after,
            path,
            end - F.length(token),
        )

    return _map_matches(text, pattern, to_finding)


def _extract_quoted_candidates(text: Column, path: Column) -> Column:
    def to_prefix(match: Column, before: Column, _: Column, end: Column) -> Column:
        return F.struct(
            F.concat(before, _strip_blanks(match)).alias("before"), end.alias("end")
        )

    def to_finding(prefix: Column, value: Column) -> Column:
        return _build_finding(
            value["token"], prefix["before"], value["after"], path, prefix["end"]
        )

    values = F.zip_with(
        find_all(text, _QUOTED_VALUE_PATTERN, 2),
        find_all(text, _QUOTED_VALUE_PATTERN, 3),
        lambda token, after: F.struct(token.alias("token"), after.alias("after")),
    )

    def build_findings(prefixes: Column) -> Column:
        findings = F.zip_with(prefixes, values, to_finding)
        return F.when(F.size(prefixes) > 0, findings).otherwise(F.array())

    return let(_map_matches(text, _QUOTED_VALUE_PATTERN, to_prefix), build_findings)


def _strip_blanks(prefix: Column) -> Column:
    """Remove horizontal whitespace, which could push the key name out of the context window."""
    return F.regexp_replace(prefix, r"\h+", "")


def _classify_spans(spans: Column, threshold: float) -> Column:
    """Sort and classify spans. If two share a start, keep the longer with the higher probability."""

    def classify_sorted(sorted_spans: Column) -> Column:
        def classify_span(span: Column, i: Column) -> Column:
            prev_span = F.get(sorted_spans, i - 1)
            next_span = F.get(sorted_spans, i + 1)
            prefix_probability = F.when(
                prev_span["start"] == span["start"], prev_span["probability"]
            )
            probability = F.greatest(span["probability"], prefix_probability)
            merged = span.withField("probability", probability)
            is_longest = ~next_span["start"].eqNullSafe(span["start"])
            return F.when(
                is_longest, merged.withField("is_secret", probability >= threshold)
            )

        return F.filter(
            F.transform(sorted_spans, classify_span), lambda span: span.isNotNull()
        )

    return let(F.sort_array(spans), classify_sorted)


def _redact_secrets(text: Column, secrets: Column) -> Column:
    """Replace secret spans with ``MASK``, using a single mask for overlapping spans."""

    def build_boundaries(field: str, step: int) -> Column:
        return F.transform(
            secrets,
            lambda secret: F.struct(
                secret[field].alias("at"), F.lit(step).alias("step")
            ),
        )

    def extract_segments(characters: Column, boundaries: Column) -> Column:
        def extract_segment(depth: Column, i: Column) -> Column:
            start = F.coalesce(F.get(boundaries, i - 1)["at"], F.lit(0))
            end = F.coalesce(F.get(boundaries, i)["at"], F.size(characters))
            return F.when(
                depth == 0,
                F.array_join(F.slice(characters, start + 1, end - start), ""),
            )

        return F.transform(offsets(boundaries["step"]), extract_segment)

    sorted_boundaries = F.sort_array(
        F.concat(build_boundaries("start", 1), build_boundaries("end", -1))
    )
    unmasked_segments = let(
        find_all(text, "(?s)."),
        lambda characters: let(
            sorted_boundaries,
            lambda boundaries: extract_segments(characters, boundaries),
        ),
    )
    return F.array_join(unmasked_segments, MASK)


def _extract_context_words(finding: Column) -> dict[str, Column]:
    """Return the path's words, plus the three before and two after the finding on the same line."""

    def tokenize(text: Column) -> Column:
        return F.transform(
            find_all(text, "[A-Z]?[a-z]+|[A-Z]+"), lambda word: F.lower(word)
        )

    words_before = tokenize(F.substring_index(finding["before"], "\n", -1))
    return {
        "path": tokenize(finding["path"]),
        "before": F.slice(F.reverse(words_before), 1, 3),
        "after": F.slice(tokenize(F.substring_index(finding["after"], "\n", 1)), 1, 2),
    }


def _lookup_word_weights(words: Column, word_weights: Mapping[str, float]) -> Column:
    weight_map = nested_literal(dict(word_weights), "map<string, double>")
    return F.array_append(
        F.transform(words, lambda word: F.try_element_at(weight_map, word)), 0.0
    )


def _fit_context_log_odds(sample: DataFrame) -> dict[str, dict[str, float]]:
    """Compute smoothed per-word log-odds for each context. The sample bounds the vocabulary size."""
    n_secrets = F.count_if("label")
    n_rows = F.count("*")
    prior = sample.agg((n_secrets + 1) / (n_rows + 2)).first()[0]
    smoothed_rate = (n_secrets + 2 * prior) / (n_rows + 2)
    log_odds = F.log(smoothed_rate / (1 - smoothed_rate) * (1 - prior) / prior)
    weights_by_context = {}
    for context, words in _extract_context_words(F.col("finding")).items():
        word_weights = (
            sample.select("label", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("word")
            .agg(log_odds.alias("weight"), n_rows.alias("rows"))
            .filter(F.col("rows") >= _MIN_CONTEXT_WORD_FINDINGS)
        )
        weights_by_context[context] = {
            row.word: row.weight for row in sorted(word_weights.collect())
        }
    return weights_by_context
