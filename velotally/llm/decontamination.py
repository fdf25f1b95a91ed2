"""Benchmark contamination detection using a positional inverted index.

The index records the positions of each word in each document. A phrase query intersects the
posting lists of its words, subtracting each word's offset in the phrase. The two rarest terms are
intersected first, so the long posting lists of common words are only read for candidate documents.

Each word is stored as a 64-bit hash, its *term*. A false positive requires a hash collision at the
exact position the phrase expects. An empty end token is appended to every text, so its posting
list gives the length of each document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.expressions import ascii_lower, let, map_windows, find_all
from velotally.llm.row_keys import ROW_KEY, add_row_keys, exclude_rejected_rows
from velotally.operators.joins import attach, materialize_lookup
from velotally.sources.scratch import materialize_and_clean_up, materialize

WINDOW_WORDS = 10
# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# This many leading bits distinguish nearly all terms in a segment and sort in three radix passes.
_SORTED_BITS = 24
_END_TOKEN = ""
_POSTING_COLUMNS = [*ROW_KEY, "pos", "term"]
_MATCH_START_KEY = ["phrase", *ROW_KEY, "start"]


def term_of(word: Column) -> Column:
    """Hash a word after lowercasing A-Z. ASCII words use ``lower``, which is faster."""
    is_ascii = F.length(word) == F.octet_length(word)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lower(word)))


def build_inverted_index(
    keyed_docs: DataFrame, phrases: DataFrame | None = None
) -> DataFrame:
    """Build an index of ``term``, the row key and zero-based ``pos``, ready to be stored.

    Each input partition becomes a segment with its postings clustered by term. No shuffle is
    needed, and the postings of a very common word are spread across all segments. If ``phrases``
    is given, only their words and the end token are indexed.
    """
    words = F.posexplode(
        F.array_append(find_all(F.col("doc.text"), WORD_PATTERN), _END_TOKEN)
    )
    postings = keyed_docs.select(*ROW_KEY, words.alias("pos", "word"))
    postings = postings.withColumn("term", term_of(F.col("word"))).drop("word")
    if phrases is not None:
        query_words = phrases.select(F.explode("words").alias("word"))
        query_words = query_words.union(
            keyed_docs.sparkSession.range(1).select(F.lit(_END_TOKEN))
        )
        vocabulary = materialize_lookup(
            query_words.select(term_of(F.col("word")).alias("term")).distinct()
        )
        postings = attach(postings, vocabulary, ["term"])
    return postings.sortWithinPartitions(
        F.shiftrightunsigned("term", 64 - _SORTED_BITS)
    )


def find_phrase_matches(
    index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all occurrences of ``phrases``, given as ``(phrase, words)``, in a stored index.

    The words must appear in order, with at most ``slop`` intervening words in total: 0 is an exact
    phrase query and more is a proximity query. Returns ``phrase``, the row key, and the ``start``
    and ``end`` positions. ``end`` is exclusive and is the earliest possible for that ``start``.
    """
    query_plans = materialize_lookup(_order_terms_by_frequency(index, phrases))
    rarest = F.get("terms", 0)
    second_rarest = F.coalesce(F.get("terms", 1), F.get("terms", 0))
    shifts = F.explode(F.sequence(F.lit(0), F.lit(slop)))

    def build_expected_postings(starts: DataFrame, term: Column) -> DataFrame:
        """Return the postings that would match ``term`` for each candidate start position."""
        required = starts.join(query_plans, "phrase").select(
            *_MATCH_START_KEY, "length", term.alias("need")
        )
        position = F.col("start") + F.col("need.offset") + F.col("shift")
        return required.withColumn("shift", shifts).select(
            *_MATCH_START_KEY,
            "length",
            "need.offset",
            "need.term",
            position.alias("pos")
        )

    rare_terms = query_plans.select(
        F.explode(F.array(rarest["term"], second_rarest["term"])).alias("term")
    )
    rare_postings = materialize(
        attach(index, materialize_lookup(rare_terms.distinct()), ["term"])
    )
    anchors = query_plans.select(
        "phrase", rarest["term"].alias("term"), rarest["offset"].alias("offset")
    )
    anchor_starts = (
        attach(rare_postings, anchors, ["term"])
        .select("phrase", *ROW_KEY, (F.col("pos") - F.col("offset")).alias("latest"))
        .withColumn("shift", shifts)
        .select("phrase", *ROW_KEY, (F.col("latest") - F.col("shift")).alias("start"))
        .filter(F.col("start") >= 0)
        .distinct()
    )
    candidates = materialize(
        build_expected_postings(anchor_starts, second_rarest)
        .join(rare_postings, _POSTING_COLUMNS, "left_semi")
        .select(*_MATCH_START_KEY)
    )

    pruned_index = index.join(
        materialize_lookup(candidates.select("id_hash").distinct()),
        "id_hash",
        "left_semi",
    )
    matches = (
        build_expected_postings(candidates, F.explode("terms"))
        .join(pruned_index, _POSTING_COLUMNS)
        .groupBy(*_MATCH_START_KEY, "length")
        .agg(F.sort_array(F.collect_set(F.struct("offset", "pos"))).alias("seen"))
        .withColumn("chain", _match_phrase_from(F.col("seen"), F.col("start")))
    )
    return matches.filter(F.col("chain.words") == F.col("length")).select(
        *_MATCH_START_KEY, "chain.end"
    )


def overlap_report(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, given as ``(item_id, text)``.

    Every n-gram of ``window`` words in an item is looked up; a shorter item is a single n-gram.
    Each word inside a match is a hit. Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of
    hit positions (zero-based, end exclusive) and the sorted, distinct ``item_ids`` that matched.

    Null and empty texts have no words and match nothing. An item with a null id produces hits but
    is omitted from ``item_ids``. Duplicate documents each get a row; duplicate items count once.
    """
    keyed_docs = add_row_keys(docs)

    def build_report() -> DataFrame:
        phrases, phrase_items = _benchmark_windows(benchmark, window)
        index = materialize(build_inverted_index(keyed_docs, phrases))
        end_postings = index.filter(F.col("term") == term_of(F.lit(_END_TOKEN)))
        matches = materialize(find_phrase_matches(index, phrases, slop))
        positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
        hits = matches.groupBy(*ROW_KEY).agg(
            F.sort_array(F.array_distinct(positions)).alias("hit")
        )
        matched_items = (
            attach(
                matches.select("phrase", *ROW_KEY).distinct(), phrase_items, ["phrase"]
            )
            .groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        hit_positions = F.coalesce("hit", F.array())
        return (
            keyed_docs.select(*ROW_KEY, "doc.doc_id")
            .join(end_postings, ROW_KEY)
            .join(hits, ROW_KEY, "left")
            .join(matched_items, ROW_KEY, "left")
            .select(
                "doc_id",
                F.col("pos").cast("long").alias("n_words"),
                F.size(hit_positions).cast("long").alias("n_hit"),
                let(hit_positions, _positions_to_spans).alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
            )
        )

    return materialize_and_clean_up(docs.sparkSession, build_report)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the documents with no ``overlap_report`` hits, including empty and duplicate ones."""
    keyed_docs = add_row_keys(docs)

    def find_contaminated_keys() -> DataFrame:
        phrases, _ = _benchmark_windows(benchmark, window)
        matches = find_phrase_matches(
            materialize(build_inverted_index(keyed_docs, phrases)), phrases, slop
        )
        return matches.select(*ROW_KEY).distinct()

    return exclude_rejected_rows(
        keyed_docs, materialize_and_clean_up(docs.sparkSession, find_contaminated_keys)
    )


def _benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct n-grams as ``(phrase, words)`` and a ``(phrase, item_id)`` mapping."""
    ngrams = map_windows(
        find_all(ascii_lower(F.col("text")), WORD_PATTERN), window, lambda ngram: ngram
    )
    item_ngrams = benchmark.select("item_id", F.explode(ngrams).alias("words"))
    phrases = materialize(
        item_ngrams.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    return (
        phrases,
        item_ngrams.join(phrases, "words").select("phrase", "item_id").distinct(),
    )


def _order_terms_by_frequency(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Sort each phrase's ``terms`` rarest first. Phrases with unindexed words cannot match and are dropped."""
    exploded_terms = F.posexplode(F.transform("words", term_of)).alias("offset", "term")
    terms = phrases.select("phrase", exploded_terms)
    vocabulary = materialize_lookup(terms.select("term").distinct())
    frequencies = index.join(vocabulary, "term", "left_semi").groupBy("term").count()
    sorted_terms = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    return (
        attach(terms, frequencies, ["term"], "left")
        .groupBy("phrase")
        .agg(sorted_terms.alias("terms"), F.count("*").alias("length"))
        .filter(F.get("terms", 0)["count"].isNotNull())
    )


def _match_phrase_from(occurrences: Column, start: Column) -> Column:
    """Greedily match a phrase from ``start``, taking the earliest valid position for each word."""

    def extend_match(acc: Column, word: Column) -> Column:
        is_in_order = F.when(word["offset"] == 0, word["pos"] == start).otherwise(
            word["pos"] >= acc["end"]
        )
        extended = F.struct(
            (acc["words"] + 1).alias("words"), (word["pos"] + 1).alias("end")
        )
        return F.when(
            (word["offset"] == acc["words"]) & is_in_order, extended
        ).otherwise(acc)

    return F.aggregate(
        occurrences, F.struct(F.lit(0).alias("words"), start.alias("end")), extend_match
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted positions into contiguous ``[start, end)`` spans."""
    next_positions = F.transform(positions, lambda position: position + 1)
    return F.zip_with(
        F.array_except(positions, next_positions),
        F.array_except(next_positions, positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
