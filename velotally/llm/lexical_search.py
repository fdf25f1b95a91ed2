"""BM25 keyword search using term-at-a-time evaluation with limited accumulators.

The inverted index is partitioned by document into segments of bounded size, which keeps posting
lists short even for the most frequent terms. Term weights are computed over the whole corpus. Each
segment computes its exact top-k documents for a block of queries, and the results are merged.

Within a segment, a query's posting lists are processed rarest term first. Once the remaining terms
cannot raise a new document to the k-th partial score, no more accumulators are created, and the
long posting lists of frequent terms are only probed for the remaining candidates. This is the
"continue" strategy of Moffat and Zobel (1996) with a lossless pruning bound. Scores are integers,
so they do not depend on summation order.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from velotally.llm.batches import Batches, text_pieces
from velotally.llm.expressions import ascii_lower, find_all
from velotally.llm.words import (
    to_list_array,
    count_distinct_pairs,
    from_list_array,
    find_run_offsets,
    split_words,
)
from velotally.operators.joins import materialize_lookup
from velotally.operators.ordered import top_n_per_group
from velotally.sources.scratch import materialize, materialize_with_metrics

TOP_K = 10
SEGMENT_BYTES = 24 << 20
# Queries are processed in blocks of about this many terms.
BLOCK_TERMS = 100_000

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Sentinel term that never occurs in text. Its row stores a segment's document ids and lengths.
_ALL_DOCS_TERM = ""
_POSTINGS_SCHEMA = "segment long, term string, holders long, occurrences long, docs array<int>, counts array<int>"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 tuning parameters.

    Attributes:
        k1_tenths: Term frequency saturation ``k1``, in tenths. Higher values saturate more slowly.
        b_percent: Document length normalization ``b``, in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def length_penalties(
        self, lengths: np.ndarray, total_docs: int, total_tokens: int
    ) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / mean_length)`` for each document, in thousandths."""
        scaled_lengths = (
            self.b_percent * total_docs * lengths.astype(object) // total_tokens
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


class PostingList(NamedTuple):
    """A query term's postings in one segment. The ascending ``docs`` score ``weight * impacts``."""

    docs: np.ndarray
    impacts: np.ndarray
    peak: int
    weight: int


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build an inverted index with one row of documents and term frequencies per segment and term.

    Requires no shuffle. Persist the result to search it more than once; an index of additional
    documents can be appended to it. Documents with no terms are not indexed.
    """
    doc_ids_type = ArrayType(docs.schema["doc_id"].dataType)
    schema = StructType.fromDDL(_POSTINGS_SCHEMA).add("doc_ids", doc_ids_type)
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Batches) -> Batches:
        for chunk_index, chunk in enumerate(text_pieces(batches, segment_bytes)):
            chunk_id = f"{TaskContext.get().partitionId()} {chunk_index}"
            for columns in _segment(chunk.sort_by("doc_id"), chunk_id):
                yield pa.record_batch(columns, names=arrow_schema.names).cast(
                    arrow_schema
                )

    return docs.select("doc_id", "text").mapInArrow(index_partition, schema)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    bm25: Bm25Params = Bm25Params(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each query. ``queries`` needs ``item_id`` and ``text``.

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``. Terms are
    weighted by their frequency in the query. Ties are broken by ascending ``doc_id``, nulls last,
    and duplicate documents are ranked separately.

    Query rows are deduplicated, and different texts with the same id (including null) are merged
    into one query. A query returns no rows if none of its terms are indexed or the index is empty.
    """
    query_terms = _extract_query_terms(queries, block_terms)
    postings = index.join(
        materialize_lookup(query_terms.select("term").distinct()), "term", "left_semi"
    )
    term_stats = materialize(
        postings.groupBy("term").agg(
            F.sum("holders").alias("df"), F.sum("occurrences").alias("cf")
        )
    )
    corpus_stats = (
        term_stats.where(F.col("term") == _ALL_DOCS_TERM).select("df", "cf").first()
    )
    total_docs, total_tokens = corpus_stats or (0, 0)

    idf = F.floor(1000 * F.log(F.lit(2.0 * total_docs + 2) / (2 * F.col("df") + 1)))
    weighted_query = F.struct("item_id", (F.col("repeats") * idf).alias("weight"))
    queries_by_term = (
        query_terms.join(term_stats, "term")
        .groupBy("block", "term", "df")
        .agg(F.collect_list(weighted_query).alias("askers"))
    )
    schema = (
        StructType()
        .add("item_id", queries.schema["item_id"].dataType)
        .add("doc_id", index.schema["doc_ids"].dataType.elementType)
        .add("score", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def score_segment(segment: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_search_segment(segment, k, bm25, total_docs, total_tokens)),
            arrow_schema,
        )

    segment_hits = (
        index.drop("holders", "occurrences")
        .join(materialize_lookup(queries_by_term), "term")
        .groupBy("block", "segment")
        .applyInArrow(score_segment, schema)
    )
    sort_keys = [-F.col("score"), F.col("doc_id").isNull(), "doc_id"]
    return top_n_per_group(segment_hits, ["item_id"], sort_keys, k, "rank").select(
        "item_id", "rank", "doc_id", "score"
    )


def accumulate_partial_scores(
    posting_lists: Sequence[PostingList], n_docs: int, k: int
) -> tuple[np.ndarray, Sequence[PostingList]]:
    """Score full posting lists until no unseen document can enter the top ``k``.

    Returns every document's partial score and the unprocessed posting lists.
    """
    scores = np.zeros(n_docs, np.int64)
    max_remaining_score = sum(
        postings.weight * postings.peak for postings in posting_lists
    )
    for n_processed, postings in enumerate(posting_lists, start=1):
        scores[postings.docs] += postings.weight * postings.impacts
        max_remaining_score -= postings.weight * postings.peak
        if np.count_nonzero(scores > max_remaining_score) >= k:
            return scores, posting_lists[n_processed:]
    return scores, []


def get_top_k_documents(
    posting_lists: Sequence[PostingList], n_docs: int, k: int
) -> list[tuple[int, int]]:
    """Return a segment's top ``k`` documents and exact scores. Expects the rarest term first."""
    partial_scores, remaining_lists = accumulate_partial_scores(
        posting_lists, n_docs, k
    )
    docs = np.flatnonzero(partial_scores)
    scores = partial_scores[docs]
    max_remaining_score = sum(
        postings.weight * postings.peak for postings in remaining_lists
    )
    for postings in remaining_lists:
        is_candidate = scores + max_remaining_score >= np.partition(scores, -k)[-k]
        docs = docs[is_candidate]
        scores = scores[is_candidate]
        positions = np.minimum(postings.docs.searchsorted(docs), len(postings.docs) - 1)
        scores += (
            postings.weight
            * postings.impacts[positions]
            * (postings.docs[positions] == docs)
        )
        max_remaining_score -= postings.weight * postings.peak
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return list(zip(docs[top_indices].tolist(), scores[top_indices].tolist()))


def _segment(chunk: pa.RecordBatch, chunk_id: str) -> Iterator[list]:
    """Yield one segment's index columns: first the all-documents row, then the term postings."""
    words = split_words(chunk["text"], _SEPARATORS)
    if not len(words.codes):
        return
    hash_input = (
        f"{chunk_id} {chunk['doc_id'].to_pylist()}".encode() + words.sizes.tobytes()
    )
    segment_id = int.from_bytes(
        hashlib.blake2b(hash_input, digest_size=8).digest(), signed=True
    )
    all_docs_offsets = np.array([0, len(chunk)])
    yield [
        [segment_id],
        [_ALL_DOCS_TERM],
        [np.count_nonzero(words.sizes)],
        [len(words.codes)],
        to_list_array(all_docs_offsets, np.arange(len(chunk))),
        to_list_array(all_docs_offsets, words.sizes),
        to_list_array(all_docs_offsets, chunk["doc_id"]),
    ]
    term_ids, docs, counts = count_distinct_pairs(words.codes, words.owners)
    offsets = find_run_offsets(term_ids)
    yield [
        np.full(len(words.vocabulary), segment_id),
        words.vocabulary,
        np.diff(offsets),
        np.add.reduceat(counts, offsets[:-1]),
        to_list_array(offsets, docs),
        to_list_array(offsets, counts),
        pa.nulls(len(words.vocabulary)),
    ]


def _extract_query_terms(queries: DataFrame, block_terms: int) -> DataFrame:
    """Return one row per query and term, with its frequency (``repeats``) and ``block``.

    ``_ALL_DOCS_TERM`` is added to every query so that it joins to each segment's document list.
    """
    distinct_queries = queries.select("item_id", "text").distinct()
    terms = F.array_append(
        find_all(ascii_lower(F.col("text")), _TERM_PATTERN), _ALL_DOCS_TERM
    )
    term_frequency = F.count_if(F.col("term") != _ALL_DOCS_TERM).alias("repeats")
    grouped = distinct_queries.select(
        "item_id", F.explode(terms).alias("term")
    ).groupBy("item_id", "term")
    query_terms, metrics = materialize_with_metrics(
        grouped.agg(term_frequency), terms=F.count("*")
    )
    n_blocks = metrics["terms"] // block_terms + 1
    return query_terms.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    )


def _search_segment(
    segment: pa.Table, k: int, bm25: Bm25Params, total_docs: int, total_tokens: int
) -> Iterator[dict]:
    """Yield one segment's top ``k`` documents for each query in a block."""
    offsets, docs = from_list_array(segment["docs"])
    _, counts = from_list_array(segment["counts"])
    all_docs_row = pc.index(segment["term"], _ALL_DOCS_TERM).as_py()
    doc_ids = segment["doc_ids"][all_docs_row].as_py()
    penalties = bm25.length_penalties(
        counts[offsets[all_docs_row] : offsets[all_docs_row + 1]],
        total_docs,
        total_tokens,
    )

    postings_by_query = defaultdict(list)
    queries_by_term = segment["askers"].to_pylist()
    for row in np.argsort(segment["df"].to_numpy()):
        span = slice(offsets[row], offsets[row + 1])
        term_docs = docs[span].astype(np.int64)
        term_freqs = counts[span].astype(np.int64)
        impacts = (
            10**9 * term_freqs // (1000 * term_freqs + penalties[term_docs]).clip(1)
        )
        max_impact = int(impacts.max())
        for query in queries_by_term[row]:
            if query["weight"]:
                postings_by_query[query["item_id"]].append(
                    PostingList(term_docs, impacts, max_impact, query["weight"])
                )
    for item_id, posting_lists in postings_by_query.items():
        for doc_index, score in get_top_k_documents(posting_lists, len(doc_ids), k):
            yield {"item_id": item_id, "doc_id": doc_ids[doc_index], "score": score}
