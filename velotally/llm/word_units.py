"""The vocabulary units that a class model clusters, and the word-to-unit lookup used in tasks.

A frequent word is its own unit. A rare or unseen word has too few contexts for that, so it falls
back to the unit of its suffix, or to the unknown unit if the suffix is also rare.

The number of units grows with the corpus, so they stay in a DataFrame. A fixed number of the most
frequent are broadcast to every task. The rest are joined to the texts that need them, so frequent
words never become hot join keys.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import Batches, text_pieces
from velotally.llm.words import count_distinct_pairs
from velotally.operators.joins import attach
from velotally.operators.ordered import add_materialized_row_numbers
from velotally.sources.scratch import materialize_and_clean_up, materialize

# End-of-text token. It cannot collide with a lower-cased word.
END = "END"
# Suffix unit names start with a space, which no word contains. A lone space is the unknown unit.
UNKNOWN_UNIT = " "
CHUNK_BYTES = 2 << 20
_SUFFIX_LENGTH = 3
_JOINED_UNITS_TYPE = "array<struct<name: string, value: long>>"


class Tokens:
    """Texts split on ASCII whitespace, with A to Z lower-cased and ``END`` appended to each text.

    Attributes:
        distinct: The distinct tokens.
        numbers: Each token's index in ``distinct``, flattened across texts.
        bounds: Offset of each text's first token, followed by the total token count.
    """

    def __init__(self, texts: pa.Array):
        lowered = pc.ascii_lower(texts.fill_null("").cast(pa.string()))
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowered, END, " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = token_lists.values.dictionary_encode()
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.bounds = token_lists.offsets.to_numpy()

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by text."""
        return np.add.reduceat(values, self.bounds[:-1])


def get_unit_name(min_count: int) -> Column:
    """Return the unit lookup key for a ``(word, count)`` row: the word, or its suffix if rare."""
    word = F.col("word")
    suffix_name = F.concat(F.lit(UNKNOWN_UNIT), F.right(word, F.lit(_SUFFIX_LENGTH)))
    return F.when((word == END) | (F.col("count") >= min_count), word).otherwise(
        suffix_name
    )


def assign_unit_ids(vocabulary: DataFrame, min_count: int) -> DataFrame:
    """Return each unit's ``name`` and id ``unit``: 0 for ``END``, then by descending count.

    Words, and the suffixes of the remaining words, become units if they occur at least
    ``min_count`` times.
    """
    spark = vocabulary.sparkSession
    name = F.col("name")
    frequent_units = (
        vocabulary.groupBy(get_unit_name(min_count).alias("name"))
        .agg((-F.sum("count")).alias("rarity"))
        .filter((name != END) & (F.col("rarity") <= -min_count))
    )
    unknown_unit = spark.range(1).select(F.lit(UNKNOWN_UNIT), F.lit(0))
    end_unit = spark.range(1).select(
        F.lit(END).alias("name"), F.col("id").alias("unit")
    )

    def build_unit_table() -> DataFrame:
        ranked = add_materialized_row_numbers(
            frequent_units.union(unknown_unit), [], ["rarity", "name"], "unit"
        )
        return end_unit.union(ranked.select("name", "unit"))

    return materialize_and_clean_up(spark, build_unit_table)


@dataclass(frozen=True)
class BroadcastUnits:
    """The ``names`` and ``values`` of the most frequent units, plus the unknown unit's value."""

    names: pa.Array
    values: np.ndarray
    other: int

    def look_up(self, words: pa.Array, joined_units: pa.ListArray) -> np.ndarray:
        """Look up each word's unit value in the broadcast units and the texts' ``joined_units``."""
        joined_names, joined_values = joined_units.flatten().flatten()
        names = pa.concat_arrays([self.names, joined_names.cast(pa.string())])
        values = np.concatenate([self.values, joined_values.to_numpy(), [self.other]])
        word_idx, suffix_idx = (
            pc.index_in(_get_word_and_suffix_names(words), names)
            .fill_null(-1)
            .to_numpy()
            .reshape(2, -1)
        )
        return values[np.where(word_idx >= 0, word_idx, suffix_idx)]


class UnitMap:
    """Maps each unit to an integer, such as its class. The top ``n_shipped`` units are broadcast.

    Attributes:
        table: Each unit's ``name``, its id ``unit`` and its ``value``.
    """

    def __init__(self, units: DataFrame, value: str, n_shipped: int):
        self.table = units.select("name", "unit", F.col(value).alias("value"))
        is_broadcast = (F.col("unit") < n_shipped) | (F.col("name") == UNKNOWN_UNIT)
        self._unshipped = self.table.filter(~is_broadcast).drop("unit")
        top_units = self.table.filter(is_broadcast).toArrow().sort_by("unit")
        names = top_units["name"].combine_chunks().cast(pa.string())
        values = top_units["value"].to_numpy()
        self.shipped = BroadcastUnits(names, values, other=int(values[-1]))

    def joined_to(self, texts: DataFrame) -> DataFrame:
        """Add a ``joined`` column with the non-broadcast units each ``text`` needs, or null."""
        if self._unshipped.isEmpty():
            return texts.withColumn("joined", F.lit(None).cast(_JOINED_UNITS_TYPE))
        broadcast_names = self.shipped.names

        def find_missing_units(batches: Batches) -> Batches:
            for chunk in text_pieces(batches, CHUNK_BYTES):
                tokens = Tokens(chunk["text"])
                names = _get_word_and_suffix_names(tokens.distinct)
                is_broadcast = pc.is_in(names, broadcast_names).to_numpy(
                    zero_copy_only=False
                )
                is_resolved = np.logical_or.accumulate(
                    is_broadcast.reshape(2, -1)
                ).ravel()
                name_indices = np.concatenate(
                    [tokens.numbers, tokens.numbers + len(tokens.distinct)]
                )
                text_indices = np.tile(
                    np.repeat(np.arange(len(chunk)), np.diff(tokens.bounds)), 2
                )
                is_missing = ~is_resolved[name_indices]
                text_idx, name_idx, _ = count_distinct_pairs(
                    text_indices[is_missing], name_indices[is_missing]
                )
                yield pa.record_batch(
                    {"row": chunk["row"].take(text_idx), "name": names.take(name_idx)}
                )

        indexed_texts = materialize(
            texts.withColumn("row", F.monotonically_increasing_id())
        )
        lookup_keys = indexed_texts.select("row", "text").mapInArrow(
            find_missing_units, "row long, name string"
        )
        matched_units = attach(lookup_keys, self._unshipped, ["name"])
        units_per_row = matched_units.groupBy("row").agg(
            F.collect_list(F.struct("name", "value")).alias("joined")
        )
        return indexed_texts.join(units_per_row, "row", "left").drop("row")


def _get_word_and_suffix_names(words: pa.Array) -> pa.Array:
    """Return the words followed by their suffix unit names."""
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH)
    return pa.concat_arrays(
        [words, pc.binary_join_element_wise(UNKNOWN_UNIT, suffixes, "")]
    )
