"""Ingest roster exports and track registration changes between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators import ordered
from velotally.operators.columns import get_category_map, recode_or_keep
from velotally.operators.joins import attach, build_race_filter
from velotally.schemas import LOADED_RIDERS_SCHEMA, RACE_KEYS, conform_to_schema
from velotally.sources.roster_exports import (
    EXPORT_FIELDS,
    get_accepted_exports,
    get_rejects,
    scan_exports,
    get_valid_records,
)
from velotally.sources.scratch import materialize
from velotally.sources.store import Store

ENTRY_KEY = ["race_id", "entry_id"]
EXPORT_ORDER = ["exported_at", "export_id"]
_TRACKED_COLUMNS = ["bib", "transponder", "last_name", "team", "rider_class"]


def get_latest_files(
    files: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest file in each group. The last column of ``order_by`` must be the file ID.

    Files are selected on metadata alone, so their contents are never compared or sorted.
    """
    id_col = order_by[-1]
    latest = files.groupBy(*group_by).agg(
        F.max(F.struct(*order_by))[id_col].alias(id_col)
    )
    return files.join(latest.select(id_col), id_col, "left_semi")


def ingest_roster(exports: DataFrame, category_maps: DataFrame, store: Store) -> None:
    """Replace each race's rows in ``riders`` with those from its latest export.

    Rejected exports and malformed records go to ``roster_quarantine``. A race whose latest export
    is rejected keeps its existing rows.
    """
    scanned = materialize(
        scan_exports(get_latest_files(exports, RACE_KEYS, EXPORT_ORDER))
    )
    riders = build_roster_rows(scanned, category_maps)
    with store.commit() as commit:
        commit.replace(
            "riders", riders, get_accepted_exports(scanned).select(*RACE_KEYS)
        )
        commit.replace(
            "roster_quarantine", get_rejects(scanned), scanned.select(*RACE_KEYS)
        )


def build_roster_rows(scanned: DataFrame, category_maps: DataFrame) -> DataFrame:
    """Build roster rows from scanned exports, mapping each rider class to its category."""
    class_map = get_category_map(category_maps, "roster")
    return conform_to_schema(
        recode_or_keep(get_valid_records(scanned), "rider_class", class_map),
        LOADED_RIDERS_SCHEMA,
    )


def _records_with_entry_id(scanned: DataFrame) -> DataFrame:
    return get_valid_records(scanned).filter(F.col("entry_id").isNotNull())


def diff_snapshots(exports: DataFrame) -> DataFrame:
    """Return the entries each export added, removed or changed since the previous accepted one."""
    scanned = materialize(scan_exports(exports))
    export_id = F.col("export_id")
    adjacent_ids = {
        "before": ordered.previous(export_id),
        "after": ordered.following(export_id),
    }
    export_links = ordered.add_running_measures(
        get_accepted_exports(scanned), RACE_KEYS, EXPORT_ORDER, adjacent_ids
    )

    # Each record takes part in two comparisons: as the new side of its own export and as the old
    # side of the next. Grouping by comparison avoids a self-join on the records.
    sides = F.array(
        F.struct(
            F.when(F.col("before").isNotNull(), export_id).alias("at"),
            F.lit(True).alias("is_new"),
        ),
        F.struct(F.col("after").alias("at"), F.lit(False).alias("is_new")),
    )
    record = F.struct("record_no", *EXPORT_FIELDS.values())
    record_pairs = (
        _records_with_entry_id(scanned)
        .transform(
            attach, export_links.select("export_id", *adjacent_ids), ["export_id"]
        )
        .select(*ENTRY_KEY, record.alias("record"), F.inline(sides))
        .filter(F.col("at").isNotNull())
        .groupBy("race_id", F.col("at").alias("export_id"), "entry_id")
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("record"))).alias("old"),
            F.max(F.when(F.col("is_new"), F.col("record"))).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~old[name].eqNullSafe(new[name]), field)
            for field, name in EXPORT_FIELDS.items()
        ),
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return record_pairs.select(
        "race_id",
        "export_id",
        "entry_id",
        change_type.alias("change"),
        F.when(old.isNotNull() & new.isNotNull(), changed_fields).alias("fields"),
    ).filter(~F.col("fields").eqNullSafe(""))


def upsert_exports(exports: DataFrame, store: Store) -> None:
    """Upsert exports into ``roster_entries``, retaining riders who have withdrawn.

    Every stored value is a minimum or maximum over the exports seen, so the upsert is idempotent
    and exports may arrive in any order.
    """
    scanned = materialize(scan_exports(exports))
    filter_races = build_race_filter(get_accepted_exports(scanned))
    entries = _records_with_entry_id(scanned).select(
        *ENTRY_KEY,
        F.col("exported_at").alias("first_seen"),
        F.struct(*EXPORT_ORDER, "record_no", *_TRACKED_COLUMNS).alias("listing"),
    )
    latest = get_accepted_exports(scanned).select(
        *RACE_KEYS, F.struct(*EXPORT_ORDER).alias("latest")
    )
    with store.commit() as commit:

        def merge(
            table: str, updates: DataFrame, key_cols: list[str], **aggregations
        ) -> None:
            combined = updates.unionByName(
                filter_races(commit.read(table, like=updates))
            )
            merged = combined.groupBy(*key_cols).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
            )
            commit.upsert(table, merged, key_cols)

        merge("roster_entries", entries, ENTRY_KEY, first_seen=F.min, listing=F.max)
        merge("latest_exports", latest, RACE_KEYS, latest=F.max)
        commit.upsert("export_quarantine", get_rejects(scanned), ["export_id"])


def roster_entries(store: Store) -> DataFrame:
    """Return the latest version of every entry. ``active`` marks those in the latest export."""
    snapshot = store.snapshot()
    return (
        snapshot.read("roster_entries")
        .transform(attach, snapshot.read("latest_exports"), RACE_KEYS)
        .select(
            *ENTRY_KEY,
            *(f"listing.{name}" for name in _TRACKED_COLUMNS),
            "first_seen",
            F.col("listing.exported_at").alias("last_seen"),
            (F.col("listing.export_id") == F.col("latest.export_id")).alias("active"),
        )
    )
