"""Document fingerprints based on FracMinHash sketches (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range, so all sketches
sample the same shingles and grow with text length. The fraction of one sketch's hashes found in
another estimates containment regardless of the texts' relative sizes, and the union of two
sketches is the sketch of both texts.

A short text may have no hash below the threshold, so a sketch also stores its minimum hash as
``least``. Two such texts have the same minimum with probability equal to their Jaccard similarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.expressions import (
    WHITESPACE_TOKEN_PATTERN,
    ascii_lower,
    let,
    map_windows,
    find_all,
)
from velotally.llm.row_keys import ROW_KEY, add_row_keys
from velotally.operators.joins import attach
from velotally.sources.scratch import materialize

SHINGLE_WORDS = 5
SCALE = 8
_HASH_RANGE = 1 << 63


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's sketch: the sorted ``hashes`` below the threshold and the minimum, ``least``.

    ASCII case and whitespace differences are ignored. A text shorter than ``shingle_words`` is a
    single shingle. Null or blank text has no hashes and a null ``least``.
    """
    max_hash = (_HASH_RANGE - 1) // scale
    hashes = map_windows(
        find_all(ascii_lower(text), WHITESPACE_TOKEN_PATTERN),
        shingle_words,
        lambda shingle: F.shiftrightunsigned(F.xxhash64(shingle), 1),
    )

    def build_sketch(all_hashes: Column) -> Column:
        sampled = F.array_distinct(
            F.filter(all_hashes, lambda value: value <= max_hash)
        )
        return F.struct(
            F.sort_array(sampled).alias("hashes"),
            F.array_min(all_hashes).alias("least"),
        )

    return let(hashes, build_sketch)


def merge(one: Column, other: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    hashes = F.sort_array(F.array_union(one["hashes"], other["hashes"]))
    return F.struct(
        hashes.alias("hashes"), F.least(one["least"], other["least"]).alias("least")
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of ``part``'s shingles in ``whole``. Null if ``part`` has no hashes."""
    return F.try_divide(_intersection_size(part, whole), F.size(part["hashes"]))


def resemblance(one: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1. Returns 1 if neither text has any words."""
    union_size = F.size(F.array_union(one["hashes"], other["hashes"]))
    same_min_hash = one["least"].eqNullSafe(other["least"]).cast("double")
    return F.coalesce(
        F.try_divide(_intersection_size(one, other), union_size), same_min_hash
    )


def sketch_to_hex(sketch_col: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal hashes in ascending order."""
    hashes = F.array_union(
        F.array_compact(F.array(sketch_col["least"])), sketch_col["hashes"]
    )
    return F.lower(F.array_join(F.transform(hashes, lambda value: F.hex(value)), ","))


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``sketch`` without a shuffle. Equal texts get equal sketches."""
    return docs.select(
        "doc_id", sketch(F.col("text"), scale, shingle_words).alias("sketch")
    )


def merge_sketches(fingerprints: DataFrame) -> DataFrame:
    """Merge a collection's sketches into one row per ``hash``, as an array would be too large."""
    return fingerprints.select(F.explode("sketch.hashes").alias("hash")).distinct()


def estimate_containment(fingerprints: DataFrame, collection: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``containment`` of each fingerprint in a ``merge_sketches`` result."""
    keyed_docs = materialize(
        add_row_keys(fingerprints).select(*ROW_KEY, "doc.doc_id", "doc.sketch.hashes")
    )
    hashes = keyed_docs.select(*ROW_KEY, F.explode("hashes").alias("hash"))
    match_counts = (
        attach(hashes, collection, ["hash"], "left_semi").groupBy(*ROW_KEY).count()
    )
    fraction = F.try_divide(F.coalesce("count", F.lit(0)), F.size("hashes"))
    return keyed_docs.join(match_counts, ROW_KEY, "left").select(
        "doc_id", fraction.alias("containment")
    )


def _intersection_size(one: Column, other: Column) -> Column:
    return F.size(F.array_intersect(one["hashes"], other["hashes"]))
