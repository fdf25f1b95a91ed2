"""Exact Jaccard similarity self-join on word shingle sets, using a forest of signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps near its root would be
saturated. The corpus is therefore partitioned into many smaller trees:

1. Deduplicate identical sets and filter out sets with too many unique shingles to match.
2. Sort the rest so near-duplicates are adjacent, and partition them into trees of bounded size.
3. Index the rarest shingles of each tree in its root, as a sparse bitmap with set size ranges.
   Joining on those bits gives an upper bound on a set's overlap with every earlier tree, so the
   set only has to probe a few candidate trees.
4. In each task, build one host tree and a second tree from a batch of its probe sets. Traverse both
   together, prune node pairs by their maximum overlap, and compute exact overlaps in the leaves.

A large near-duplicate cluster is thus spread across many trees and tasks. Counting its matching
pairs takes time linear in their number, but each task emits only a spanning forest of them.
Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.functions.arithmetic import floor_div
from velotally.llm.batches import Batches
from velotally.llm.row_keys import ROW_KEY
from velotally.llm.shingle_rarity import CHUNK_BYTES, PREFIX_HITS, build_set_profiles
from velotally.llm.signature_tree import SimilarPairs, SignatureJoin
from velotally.llm.words import build_shingle_sets
from velotally.operators import ordered
from velotally.operators.components import connected_components
from velotally.operators.joins import attach, salted_join
from velotally.sources.scratch import materialize

# Fixed overhead added to each set's text size, which caps the number of sets per tree.
_SET_BYTES = 1024
# Within a task, sets are sorted into logarithmic size buckets, each about 20% wide.
_SIZE_CLASSES_PER_E = 5


@dataclass(frozen=True)
class Similarity:
    """Shingle width in words and the minimum Jaccard similarity, in percent, for a match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} needs at least one word and a percentage above 0")


class JaccardJoin:
    """Find near-duplicate documents. The constructor eagerly builds the forest all results share.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width forms a single shingle. Null or blank texts have no shingles and never match, not
    even each other. Each row is a separate document, so duplicate rows match each other. There are
    no false negatives.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        tree_bytes: int = CHUNK_BYTES,
    ):
        self._similarity = similarity
        self._tree_bytes = tree_bytes
        self._rows = materialize(
            build_set_profiles(
                docs, similarity.shingle_words, similarity.percent, tree_bytes
            ).withColumn("weight", F.octet_length("text").cast("long") + _SET_BYTES)
        )
        self._linkable = self._rows.filter(F.col("weight").isNotNull())
        self._sets = materialize(self._plant())
        self._visits = materialize(self._visit_roots())

    def groups(self) -> DataFrame:
        """Assign each input row to a near-duplicate cluster.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``same_as``.
        ``component_id`` is the minimum id in the row's connected component, and ``same_as`` is the
        minimum id with an identical shingle set. Both may be the row's own id, and are null only if
        all of those ids are null. ``n_links`` is the number of other rows that this row matches.
        """
        edges = materialize(
            self._traverse(_build_spanning_forest, "set_no long, root long, links long")
        )
        roots = connected_components(edges.select("set_no", "root")).toDF(
            "set_no", "root"
        )
        link_counts = edges.groupBy("set_no").agg(F.sum("links").alias("links"))
        sets = materialize(
            self._sets.join(roots, "set_no", "left")
            .join(link_counts, "set_no", "left")
            .select(
                "set_key",
                "same_as",
                F.coalesce("root", "set_no").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            )
        )
        component_ids = sets.groupBy("root").agg(F.min("same_as").alias("component_id"))
        labeled_sets = salted_join(sets, component_ids, ["root"], ["set_key"])
        singletons = self._rows.filter(F.col("weight").isNull()).withColumns(
            {
                "component_id": F.col("doc_id"),
                "n_links": F.lit(0),
                "same_as": F.col("doc_id"),
            }
        )
        n_shingles = F.col("size").alias("n_shingles")
        columns = ["doc_id", n_shingles, "component_id", "n_links", "same_as"]
        labeled_rows = salted_join(self._linkable, labeled_sets, ["set_key"], ROW_KEY)
        return labeled_rows.select(*columns).union(singletons.select(*columns))

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``left_id``, ``right_id``, ``jaccard``.

        Sets are identified by their ``same_as`` id. Use :meth:`groups` to map them to documents.
        """
        id_type = self._sets.schema["same_as"].dataType
        schema = (
            StructType()
            .add("one", id_type)
            .add("other", id_type)
            .add("jaccard", "double")
        )
        sorted_ids = F.array_sort(F.array("one", "other"))
        return self._traverse(_build_pair_batches, schema).select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        )

    def _plant(self) -> DataFrame:
        """Deduplicate sets and assign each a ``tree`` and a ``set_no`` from cumulative weight."""
        sort_keys = ["anchor", "private", "size", "set_key"]
        distinct_sets = self._linkable.groupBy("commonness", *sort_keys).agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("same_as"),
            F.min(F.struct("weight", *ROW_KEY)).alias("sample"),
        )
        with_offsets = ordered.add_running_measures(
            distinct_sets,
            ["commonness"],
            sort_keys,
            {"offset": ordered.total(F.col("sample.weight"))},
        )
        set_no = F.shiftleft("commonness", 56) + F.col("offset")
        tree = floor_div(set_no, self._tree_bytes)
        columns = ["set_key", "size", "copies", "same_as", "sample.*"]
        return with_offsets.select(set_no.alias("set_no"), tree.alias("tree"), *columns)

    def _visit_roots(self) -> DataFrame:
        """Find the earlier trees (``host``) that may contain a match for each set.

        Uses prefix filtering: if a root contains too few of a set's rarest shingles, no set in that
        tree can reach the threshold. Each host's probe sets are assigned to a ``batch`` of about
        the size of one tree.
        """
        percent = self._similarity.percent
        size = F.col("size")
        prefix_bits = self._sets.join(
            self._linkable.select(*ROW_KEY, "prefix"), ROW_KEY
        ).select("set_no", "tree", "size", F.explode("prefix").alias("bit"))
        roots = prefix_bits.groupBy("bit", F.col("tree").alias("host")).agg(
            F.min(size).alias("smallest"), F.max(size).alias("largest")
        )
        hits = attach(prefix_bits, roots, ["bit"]).filter(
            (F.col("host") < F.col("tree"))
            & (100 * size >= percent * F.col("smallest"))
            & (100 * F.col("largest") >= percent * size)
        )
        has_enough_hits = (F.col("count") >= PREFIX_HITS) | (
            100 * F.col("count") >= percent * size
        )
        candidates = (
            hits.groupBy("set_no", "size", "host").count().filter(has_enough_hits)
        )
        probe_sets = self._sets.join(candidates.select("set_no", "host"), "set_no")
        measures = {"load": ordered.total(F.col("weight"))}
        with_load = ordered.add_running_measures(
            probe_sets, ["host"], ["set_no"], measures
        )
        return with_load.withColumn("batch", floor_div(F.col("load"), self._tree_bytes))

    def _traverse(
        self,
        build_output: Callable[[pa.Table, Iterator[SimilarPairs]], Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Join each tree with itself and its probe sets, passing matches to ``build_output``."""
        last_batches = self._visits.groupBy("host").agg(F.max("batch").alias("last"))
        batch_ids = F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))
        host_sets = (
            self._sets.withColumn("host", F.col("tree"))
            .transform(attach, last_batches, ["host"], "left")
            .withColumn("batch", F.explode(batch_ids))
        )
        columns = [
            *("host", "batch", "set_no", "size", "copies", "same_as", *ROW_KEY),
            (F.col("host") != F.col("tree")).alias("visits"),
            F.floor(_SIZE_CLASSES_PER_E * F.log("size")).alias("size_class"),
        ]
        assignments = host_sets.select(*columns).union(self._visits.select(*columns))
        with_texts = assignments.join(
            self._linkable.select(*ROW_KEY, "text"), ROW_KEY
        ).drop(*ROW_KEY)
        shingle_words = self._similarity.shingle_words
        percent = self._similarity.percent

        def join_group(batches: Batches) -> Batches:
            sort_keys = [
                (name, "ascending") for name in ("visits", "size_class", "set_no")
            ]
            sets = pa.Table.from_batches(batches).sort_by(sort_keys)
            yield from build_output(
                sets, _find_similar_pairs(sets, shingle_words, percent)
            )

        return with_texts.groupBy("host", "batch").applyInArrow(join_group, schema)


def _find_similar_pairs(
    sets: pa.Table, shingle_words: int, percent: int
) -> Iterator[SimilarPairs]:
    """Yield matches between the host tree and its probe sets. Batch 0 also self-joins the host."""
    join = SignatureJoin(build_shingle_sets(sets["text"], shingle_words), percent)
    n_host_sets = len(sets) - np.count_nonzero(sets["visits"].to_numpy())
    host_tree = join.tree(range(n_host_sets))
    if sets["batch"][0].as_py() == 0:
        yield from join.links(host_tree, host_tree)
    if n_host_sets < len(sets):
        yield from join.links(host_tree, join.tree(range(n_host_sets, len(sets))))


def _build_spanning_forest(sets: pa.Table, links: Iterator[SimilarPairs]) -> Batches:
    """Yield each matched set's union-find root and number of matching rows within this task."""
    copies = sets["copies"].to_numpy()
    set_no = sets["set_no"].to_numpy()
    roots = np.arange(len(sets))
    degrees = np.zeros(len(sets), np.int64)
    for left, right, _ in links:
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    forest = pa.record_batch(
        {"set_no": set_no, "root": set_no[roots], "links": degrees}
    )
    yield forest.filter(degrees > 0)


def _build_pair_batches(sets: pa.Table, links: Iterator[SimilarPairs]) -> Batches:
    ids = sets["same_as"].combine_chunks()
    sizes = sets["size"].to_numpy()
    for left, right, overlap in links:
        jaccard = overlap / (sizes[left] + sizes[right] - overlap)
        yield pa.record_batch(
            {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}
        )
