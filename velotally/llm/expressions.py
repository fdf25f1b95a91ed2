"""Column expression helpers for operators that use only built-in Spark SQL functions."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a sequence of any characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body`` to the result.

    Spark re-evaluates an expression referenced in a lambda for every element, even if an earlier
    ``select`` aliased it. On a long text, that would take quadratic time.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, keeping the query plan small at any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all regex matches in order. Null text is treated as empty."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def map_windows(words: Column, width: int, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each sliding window of ``width`` words. Shorter non-empty input is one window."""

    def apply_to_windows(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        mapped = F.transform(starts, lambda start: func(F.slice(tokens, start, width)))
        return F.when(F.size(tokens) > 0, mapped).otherwise(F.array())

    return let(words, apply_to_windows)


def offsets(lengths: Column) -> Column:
    """Return the exclusive prefix sums of ``lengths``, followed by the total.

    Appending to an array copies it, so the sums are computed in blocks.
    """

    def prefix_sums(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
        )

    def sum_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: prefix_sums(F.slice(values, start, _SUM_BLOCK_SIZE))
        )

    def add_base_offset(block: Column, base: Column) -> Column:
        return F.transform(
            F.slice(block, 1, F.size(block) - 1), lambda value: value + base
        )

    def merge_blocks(blocks: Column) -> Column:
        bases = prefix_sums(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(bases, 1, F.size(blocks)), add_base_offset)
        )

    return let(let(F.array_append(lengths, 0), sum_blocks), merge_blocks)
