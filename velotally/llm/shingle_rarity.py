"""Compute corpus-wide shingle document frequencies without exploding to one row per shingle.

Documents are hash-partitioned into chunks of bounded size, and shingles into the same number of
buckets. Each chunk counts its shingles locally and sends one array to each bucket. The bucket sums
the counts and responds to each request in the same order, with one byte per shingle. This avoids
skew: a shingle found in a third of all documents costs one entry per chunk, like any other.

Within a bucket, shingles are identified by 32 hash bits. Collisions inflate the frequency of about
one in 4,000, but consistently for all documents. That can add work downstream, but never causes a
similar pair to be missed.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velotally.llm.row_keys import ROW_KEY, add_row_keys
from velotally.llm.words import (
    Tokens,
    to_list_array,
    from_list_array,
    find_run_offsets,
    build_shingle_sets,
)

CHUNK_BYTES = 8 << 20
# Prefixes are extended so that those of two similar sets share this many tokens (Wang et al., 2012).
PREFIX_HITS = 3

_ROW_BYTES = 256
_FREQUENCY_REQUEST_SCHEMA = (
    "piece long, bucket long, tails array<int>, holders array<int>"
)
_FREQUENCY_RESPONSE_SCHEMA = "piece long, bucket long, commonness array<byte>"
_PROFILE_SCHEMA = "set_key binary, size long, private long, commonness long, anchor long, prefix array<long>"


def build_set_profiles(
    docs: DataFrame, shingle_words: int, percent: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Profile each row's shingle set for a Jaccard similarity join with threshold ``percent``.

    Returns the row key, ``doc_id`` and:

    * ``set_key`` and ``size``: a digest of the set, and its shingle count;
    * ``private``: the number of shingles that occur in no other row;
    * ``commonness`` and ``anchor``: the frequency grade of the median shingle, and the set's
      minimum hash within that grade. Most near duplicates match on both;
    * ``prefix``: the rarest shingles, excluding those unique to the row;
    * ``text``: null if the set is empty or has too many unique shingles to match any other.
    """
    keyed_docs = add_row_keys(docs).select(*ROW_KEY, "doc.doc_id", "doc.text")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(
        parallelism,
        (keyed_docs.agg(F.sum(row_bytes)).first()[0] or 0) // chunk_bytes + 1,
    )
    chunks = keyed_docs.withColumn(
        "piece", F.pmod(F.xxhash64(*ROW_KEY), F.lit(n_chunks))
    ).groupBy("piece")
    schema = StructType(
        [*keyed_docs.schema, *StructType.fromDDL(_PROFILE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_requests(chunk: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            build_shingle_sets(chunk["text"], shingle_words),
            chunk["piece"][0].as_py(),
            n_chunks,
        )

    def build_profiles(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        _, frequency_grades = from_list_array(responses.sort_by("bucket")["commonness"])
        columns, is_candidate = _compute_profile_columns(
            build_shingle_sets(chunk["text"], shingle_words), frequency_grades, percent
        )
        key_columns = {name: chunk[name] for name in (*ROW_KEY, "doc_id")}
        text = pc.if_else(is_candidate, chunk["text"], None)
        return pa.table({**key_columns, "text": text, **columns}).cast(arrow_schema)

    requests = chunks.applyInArrow(build_requests, _FREQUENCY_REQUEST_SCHEMA)
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_grades, _FREQUENCY_RESPONSE_SCHEMA
    )
    return chunks.cogroup(responses.groupBy("piece")).applyInArrow(
        build_profiles, schema
    )


def _build_frequency_requests(sets: Tokens, chunk_id: int, n_buckets: int) -> pa.Table:
    """Build one request per bucket. Buckets are hash ranges, so each is a sorted vocabulary slice."""
    bucket_ids = ((sets.vocabulary >> 32) * n_buckets >> 32).astype(np.int64)
    offsets = find_run_offsets(bucket_ids)
    return pa.table(
        {
            "piece": np.full(len(offsets[:-1]), chunk_id),
            "bucket": bucket_ids[offsets[:-1]],
            "tails": to_list_array(offsets, sets.vocabulary.astype(np.int32)),
            "holders": to_list_array(offsets, np.bincount(sets.codes).astype(np.int32)),
        }
    )


def _compute_frequency_grades(questions: pa.Table) -> pa.Table:
    """Grade shingles by document frequency: 0 for a single row, plus two for each doubling."""
    offsets, hash_suffixes = from_list_array(questions["tails"])
    _, shingle_ids = np.unique(hash_suffixes, return_inverse=True)
    doc_frequencies = np.bincount(shingle_ids, from_list_array(questions["holders"])[1])
    grades = np.ceil(2 * np.log2(doc_frequencies)).astype(np.int8)
    request_keys = questions.select(["piece", "bucket"])
    return request_keys.append_column(
        "commonness", to_list_array(offsets, grades[shingle_ids])
    )


def _compute_profile_columns(
    sets: Tokens, frequency_grades: np.ndarray, percent: int
) -> tuple[dict, np.ndarray]:
    """Return the profile columns and a mask of the sets that could match another set."""
    hashes = sets.vocabulary.view(np.int64)
    set_ids = sets.owners
    offsets = sets.starts
    n_sets = len(sets.sizes)
    # A single sort puts every set in the global token order: by grade, then by hash.
    sorted_keys = np.sort(
        set_ids << 40 | frequency_grades[sets.codes].astype(np.int64) << 32 | sets.codes
    )
    grades = sorted_keys >> 32 & 0xFF
    codes = sorted_keys & 0xFFFFFFFF
    n_unique = np.bincount(set_ids[grades == 0], minlength=n_sets)
    max_unmatched = sets.sizes * (100 - percent) // 100
    is_candidate = (sets.sizes > 0) & (n_unique <= max_unmatched)

    prefix_ends = np.where(is_candidate, offsets[:-1] + max_unmatched + PREFIX_HITS, 0)
    prefix_indices = np.flatnonzero(
        (grades > 0) & (np.arange(len(sorted_keys)) < prefix_ends[set_ids])
    )
    median_indices = (offsets[:-1] + sets.sizes // 2)[is_candidate]
    median_grade, anchor = np.zeros((2, n_sets), np.int64)
    median_grade[is_candidate] = grades[median_indices]
    anchor[is_candidate] = hashes[
        codes[sorted_keys.searchsorted(sorted_keys[median_indices] >> 32 << 32)]
    ]
    hashes_by_set = (hashes[sets.codes[start:end]] for start, end in pairwise(offsets))
    columns = {
        "set_key": [
            hashlib.sha256(set_hashes).digest()[:16] for set_hashes in hashes_by_set
        ],
        "size": sets.sizes,
        "private": n_unique,
        "commonness": median_grade,
        "anchor": anchor,
        "prefix": to_list_array(
            prefix_indices.searchsorted(offsets), hashes[codes[prefix_indices]]
        ),
    }
    return columns, is_candidate
