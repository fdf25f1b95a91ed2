"""Audit what each quality filter removes under every possible filter order.

Each document is summarized by its *mask*, a bitmask of the filters it fails. The corpus is
aggregated into counters per part and mask, and the results for every order are derived from those.

Most filters depend only on the text. The last one deduplicates: it removes a document if another
with a smaller id has the same text, so a later file can change the outcome. Files are therefore
processed as a stateful stream. For each text, the state stores the smallest id seen so far (the
canonical document, or *holder*) and its counter key. When a smaller id arrives, the previous holder
is retracted from its counter and recounted as a duplicate. Subsequent runs read only new files.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from velotally.llm.batches import Batches
from velotally.llm.expressions import WHITESPACE_TOKEN_PATTERN, nested_literal, find_all
from velotally.sources.store import Commit, Store
from velotally.streaming.sink import StreamingJob

Filters = Mapping[str, Callable[[Column], Column]]

COUNTERS_TABLE = "mask_counters"
MICRO_BATCHES = 4
# One Python call per text would dominate the runtime, so this many texts share a state key.
TEXTS_PER_KEY = 1024

_COUNTER_KEY = ["part", "mask", "good", "toxic"]
_DELTA_SCHEMA = "part string, mask int, good boolean, toxic boolean, docs long"
_CANDIDATE_SCHEMA = f"digest binary, doc_id long, {_DELTA_SCHEMA}"
_MAX_DOC_ID = 2**63 - 1
# Sentinel digest for rows already known to be duplicates, which need no state.
_RESOLVED_DIGEST = b""
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def too_short(text: Column, words: int = 200) -> Column:
    return F.size(find_all(text, WHITESPACE_TOKEN_PATTERN)) < words


def repetitive(text: Column, distinct_percent: int = 50) -> Column:
    words = find_all(text, WHITESPACE_TOKEN_PATTERN)
    n_distinct = F.size(F.array_distinct(words)).cast("long")
    return 100 * n_distinct < distinct_percent * F.size(words).cast("long")


def shouting(text: Column, capitals_percent: int = 2) -> Column:
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return 100 * n_uppercase > capitals_percent * F.length(text).cast("long")


def has_markup(text: Column) -> Column:
    return text.rlike("[#$%&*|]")


# Maps each filter's letter to a predicate that is true when a text fails the filter.
TEXT_FILTERS: Filters = {
    "A": too_short,
    "B": repetitive,
    "C": shouting,
    "D": has_markup,
}
DUPLICATE_FILTER = "E"


def count_masks(
    documents: str,
    labels: DataFrame,
    store: Store,
    filters: Filters = TEXT_FILTERS,
    micro_batches: int = MICRO_BATCHES,
    expected_documents: int = 0,
) -> DataFrame:
    """Incrementally update the store's counters from a Parquet file or directory and return them.

    Each counter holds the number of ``docs`` for one ``part`` (the source), ``mask`` and pair of
    ``good`` and ``toxic`` labels, and how many were ``retracted`` from it. The mask has one bit per
    entry in ``filters``, followed by one for duplicates. An interrupted run resumes where it
    stopped. The first run sizes the state for the larger of the current document count and
    ``expected_documents``.

    Null text and null source are treated as "", and a null id as the largest id. Every row is
    counted, and rows that tie for a text's smallest id are not duplicates. A document has a label
    if any of its rows in ``labels`` had the value 1 when it was read. Other columns are not read.
    """
    spark = _stateful_session(store.spark)
    doc_stream, n_rows = _stream_files(spark, documents, micro_batches)
    n_keys = _resolve_state_key_count(
        store, "".join(filters), max(n_rows, expected_documents)
    )
    copy_bit = 1 << len(filters)

    def preaggregate(batches: Batches) -> Batches:
        for batch in batches:
            yield from _preaggregate_duplicates(batch, copy_bit).to_batches()

    def update_state(
        _: tuple, candidates: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        new_rows = pd.concat(candidates).drop(columns="key")
        state_rows = _deserialize_state(state.get[0]) if state.exists else new_rows[:0]
        holders, changes = resolve_duplicates(state_rows, new_rows, copy_bit)
        state.update((_serialize_state(holders),))
        yield changes

    salted_key = F.when(
        F.col("digest") == _RESOLVED_DIGEST, F.xxhash64("doc_id", *_COUNTER_KEY)
    )
    changes = (
        _compute_masks(doc_stream, labels, filters)
        .mapInArrow(preaggregate, _CANDIDATE_SCHEMA)
        .withColumn(
            "key", F.pmod(F.coalesce(salted_key, F.xxhash64("digest")), F.lit(n_keys))
        )
        .groupBy("key")
        .applyInPandasWithState(
            update_state,
            _DELTA_SCHEMA,
            "holders binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    job = StreamingJob(COUNTERS_TABLE, changes, _add_to_counters)
    job.start(store).awaitTermination()
    job.ensure_tables(store)
    return store.read(COUNTERS_TABLE)


def resolve_duplicates(
    state_rows: pd.DataFrame, new_rows: pd.DataFrame, copy_bit: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Deduplicate new rows against the state. Return the canonical rows and signed counter deltas."""
    rows = pd.concat([state_rows, new_rows], ignore_index=True)
    is_counted = rows.index < len(state_rows)
    min_ids = rows.groupby("digest", sort=False)["doc_id"].transform("min")
    is_canonical = (rows["doc_id"] == min_ids) & (rows["digest"] != _RESOLVED_DIGEST)
    superseded = rows[is_counted & ~is_canonical]
    duplicates = rows[~is_canonical]
    changes = [
        rows[is_canonical & ~is_counted],
        superseded.assign(docs=-superseded["docs"]),
        duplicates.assign(mask=duplicates["mask"] | copy_bit),
    ]
    return (
        rows[is_canonical],
        pd.concat(changes, ignore_index=True)[[*_COUNTER_KEY, "docs"]],
    )


def interaction_report(
    counters: DataFrame, letters: str = "".join([*TEXT_FILTERS, DUPLICATE_FILTER])
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, given one letter per mask bit.

    The columns count the part's documents that are ``kept`` after the step, ``removed`` by it, or
    ``redundant`` (they fail its filter but were already removed). ``good_lost`` and ``toxic_lost``
    count the removed documents with each label. Two columns are independent of the order:
    ``unique_fails`` counts documents that fail only this filter, and ``shapley`` sums its removals
    over all orders. Divide that by the number of orders to get the filter's Shapley value. Empty
    input produces no rows.
    """
    orders = list(permutations(range(len(letters))))
    steps = [
        {
            "filter_order": "".join(letters[bit] for bit in order),
            "step": step_idx + 1,
            "own": 1 << order[step_idx],
            "earlier": sum(1 << bit for bit in order[:step_idx]),
        }
        for order in orders
        for step_idx in range(len(letters))
    ]
    steps_schema = "array<struct<filter_order string, step int, own int, earlier int>>"
    # Each part has at most four counters per mask, so the collected list stays small.
    by_part = counters.where(F.col("docs") > 0).groupBy("part")
    part_steps = by_part.agg(
        F.collect_list(F.struct(*_COUNTER_KEY[1:], "docs")).alias("counters")
    ).select("*", F.inline(nested_literal(steps, steps_schema)))

    def weighted_sum(weight: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "counters",
            F.lit(0).cast("long"),
            lambda acc, counter: acc + counter["docs"] * weight(counter).cast("long"),
        )

    def fails(counter: Column, mask_col: str) -> Column:
        return counter["mask"].bitwiseAND(F.col(mask_col)) != 0

    def is_removed(counter: Column) -> Column:
        return fails(counter, "own") & ~fails(counter, "earlier")

    def shapley_weight(counter: Column) -> Column:
        """Count the orders in which this filter removes a document; its failed filters split them evenly."""
        n_orders = factorial(len(letters)) / F.bit_count(counter["mask"])
        return F.when(fails(counter, "own"), n_orders).otherwise(0)

    weights = {
        "kept": lambda counter: ~fails(counter, "own") & ~fails(counter, "earlier"),
        "removed": is_removed,
        "redundant": lambda counter: fails(counter, "own") & fails(counter, "earlier"),
        "unique_fails": lambda counter: counter["mask"] == F.col("own"),
        "good_lost": lambda counter: is_removed(counter) & counter["good"],
        "toxic_lost": lambda counter: is_removed(counter) & counter["toxic"],
        "shapley": shapley_weight,
    }
    totals = (weighted_sum(weight).alias(name) for name, weight in weights.items())
    return part_steps.select("part", "filter_order", "step", *totals)


def _stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session, defaulting to off-heap RocksDB streaming state unless configured otherwise."""
    session = spark.newSession()
    for name, value in {**_ROCKSDB_STATE_CONF, **spark.conf.getAll}.items():
        if name in _ROCKSDB_STATE_CONF or spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _stream_files(
    spark: SparkSession, path: str, micro_batches: int
) -> tuple[DataFrame, int]:
    """Return a file stream over a Parquet table, and the table's current row count."""
    table = spark.read.parquet(path)
    n_rows, n_files, last_file_name = (
        table.select("_metadata.*")
        .agg(F.count("*"), F.count_distinct("file_path"), F.max("file_name"))
        .first()
    )
    if last_file_name and path.endswith(f"/{last_file_name}"):
        # The file source requires a directory or glob, so rewrite a single file path as a glob.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    options = {
        "maxFilesPerTrigger": max(1, -(-n_files // micro_batches)),
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(table.schema).options(**options).parquet(path),
        n_rows,
    )


def _resolve_state_key_count(store: Store, letters: str, documents: int) -> int:
    """Return the number of state keys. Like the filters, it must not change after the first run."""
    if COUNTERS_TABLE not in store.snapshot().marks:
        with store.commit() as commit:
            commit.marks[COUNTERS_TABLE] = {
                "letters": letters,
                "keys": documents // TEXTS_PER_KEY + 1,
            }
    stored_config = store.snapshot().marks[COUNTERS_TABLE]
    if stored_config["letters"] != letters:
        raise ValueError(
            f"these counters are for the filters {stored_config['letters']}"
        )
    return stored_config["keys"]


def _compute_masks(docs: DataFrame, labels: DataFrame, filters: Filters) -> DataFrame:
    """Return each document's text digest, id and counter key, dropping the text itself."""
    text = F.coalesce("text", F.lit(""))
    bits = (
        F.when(predicate(text), 1 << bit).otherwise(0)
        for bit, predicate in enumerate(filters.values())
    )
    doc_masks = docs.select(
        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest"),
        F.col("doc_id").cast("long"),
        F.coalesce("source", F.lit("")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    defaults = {"doc_id": _MAX_DOC_ID, "good": False, "toxic": False}
    return doc_masks.join(doc_labels, "doc_id", "left").withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def _preaggregate_duplicates(batch: pa.RecordBatch, copy_bit: int) -> pa.Table:
    """Pre-aggregate duplicates within a batch so that a common text is shuffled once per batch."""
    digests = batch["digest"].dictionary_encode()
    ids = batch["doc_id"].to_numpy()
    min_ids = np.full(len(digests.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_ids, digests.indices.to_numpy(), ids)
    is_canonical = ids == min_ids[digests.indices.to_numpy()]
    columns = {
        "digest": pc.if_else(is_canonical, batch["digest"], _RESOLVED_DIGEST),
        "doc_id": np.where(is_canonical, ids, ids.min(initial=_MAX_DOC_ID)),
        **{name: batch[name] for name in _COUNTER_KEY},
        "mask": batch["mask"].to_numpy()
        | np.where(is_canonical, 0, copy_bit).astype(np.int32),
    }
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "docs"})


def _serialize_state(holders: pd.DataFrame) -> bytes:
    table = pa.table({name: holders[name].to_numpy() for name in holders})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_state(state: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(state).read_pandas(use_threads=False)


def _add_to_counters(changes: DataFrame, commit: Commit) -> None:
    deltas = changes.withColumn("retracted", F.greatest(-F.col("docs"), F.lit(0)))
    grouped = deltas.unionByName(commit.read(COUNTERS_TABLE, like=deltas)).groupBy(
        *_COUNTER_KEY
    )
    sums = (F.sum(name).alias(name) for name in ("docs", "retracted"))
    commit.overwrite(COUNTERS_TABLE, grouped.agg(*sums))
