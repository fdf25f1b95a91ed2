"""Near-duplicate detection with SimHash (Charikar, 2002)."""

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.llm.batches import Batches, text_pieces, utf8
from velotally.llm.popcount_grid import PopcountGrid, find_hamming_links
from velotally.llm.row_keys import ROW_KEY, add_row_keys, exclude_rejected_rows
from velotally.operators.components import connected_components
from velotally.operators.joins import salted_join
from velotally.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint of UTF-8 text: the bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each
    time. Text shorter than a shingle is treated as one shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hashes := [
        xxhash.xxh64_digest(s, _SEED) for s in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's minimum id) and ``keep``,
    which is true for exactly one row per group, a row with that id. No matching pair is missed.

    Null and blank texts have fingerprint 0 and so form one group. Null ids sort last, so
    ``component_id`` is null only if all ids in the group are. Only one of any identical rows is kept.
    """
    return _assign_duplicate_groups(
        add_row_keys(docs), shingle_words, max_distance
    ).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per group, as selected by ``find_near_duplicate_groups``."""
    keyed_docs = add_row_keys(docs)
    return exclude_rejected_rows(
        keyed_docs,
        _assign_duplicate_groups(keyed_docs, shingle_words, max_distance).filter(
            ~F.col("keep")
        ),
    )


def _compute_fingerprints(keyed_docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in text_pieces(batches):
            values = [simhash(text, shingle_words) for text in utf8(batch["text"])]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, "int64")
            )

    texts = keyed_docs.select(*ROW_KEY, "doc.doc_id", "doc.text")
    schema = StructType(texts.schema.fields[:-1]).add("fingerprint", "long")
    return texts.mapInArrow(fingerprint_batches, schema)


def _assign_duplicate_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(_compute_fingerprints(keyed_docs, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "variant")
    # Deduplicate fingerprints so that each is searched once, however many documents share it.
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_hamming_links(
        distinct_fingerprints.select("fingerprint"), PopcountGrid(max_distance)
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        members.drop("first"), representatives, ["root"], ["fingerprint"]
    )
    return salted_join(fingerprints, assignments, ["fingerprint"], ROW_KEY).select(
        *ROW_KEY,
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("keep"),
    )
