"""Expose the scoring steps as named views that can be queried in SQL.

Each view is defined by the Spark SQL template of the same name in ``view_sql``, rendered with the
rules and its upstream steps. Views are not materialized, so they reflect the tables at query time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from velotally.functions.durations import SECOND_US
from velotally.parallel import run_concurrently
from velotally.race_data import SCORED_TABLES, RaceData
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import STAGE_CATEGORY_KEYS
from velotally.sources.archive import TABLE_SCHEMAS
from velotally.sources.catalog import Namespace, identifier, quote_sql_string
from velotally.sources.store import Store, remove_commit_listener

_VIEW_SQL_DIR = Path(__file__).with_name("view_sql")

BASE_TABLES = (*SCORED_TABLES, "team_quotas")
# Maps each derived view to the measure column that is summed in VIEW_SUMMARY_SQL.
VIEW_MEASURES = {
    "points_totals": "points",
    "rider_bonus": "bonus_s",
    "stage_bonus": "bonus_s",
    "stage_best": "best_time_us",
    "lap_adjusted_results": "adjusted_us",
    "stage_net_times": "net_us",
    "gross_totals": "gross_us",
    "overall_times": "adjusted_net_us",
    "overall_times_with_team": "net_us",
}
LAP_ADJUSTED_COLUMNS = [
    *STAGE_CATEGORY_KEYS,
    "bib",
    "laps",
    "time_us",
    "best_time_us",
    "best_laps",
    "adjusted_us",
]

VIEW_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{view}' AS view_name, race_id, count(*) AS row_count, sum({measure}) AS total"
    f" FROM {view} GROUP BY race_id"
    for view, measure in VIEW_MEASURES.items()
)


def register_archive_views(
    spark: SparkSession,
    archive: str,
    database: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Register an archive's scored tables, team quotas and derived views in the catalog.

    They persist for the catalog's lifetime, are visible to all its sessions, and pick up files
    added to the archive's folders later. Calling again redefines them for the given archive and rules.
    """
    remove_commit_listener(__name__)
    namespace = Namespace(spark, database)
    table_specs = (
        (table, f"{archive}/{table}.parquet", TABLE_SCHEMAS[table])
        for table in BASE_TABLES
    )
    run_concurrently(spark, *(partial(namespace.link, *spec) for spec in table_specs))
    definitions = _iter_view_definitions(
        lambda table: namespace[table], rules, TABLE_SCHEMAS["riders"].names
    )
    run_concurrently(
        spark, *(partial(namespace.define, *definition) for definition in definitions)
    )


def register_standings_views(data: RaceData, quotas: DataFrame) -> None:
    """Register the given DataFrames and their derived views as session-scoped temporary views."""
    remove_commit_listener(__name__)
    _register_temp_views({**data.by_table_name(), "team_quotas": quotas})
    for name, query, _ in _iter_view_definitions(
        identifier, data.rules, data.roster.columns
    ):
        quotas.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def register_store_views(
    store: Store, quotas: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Register temporary views over a store, refreshed on each commit by this application."""
    register_standings_views(RaceData.read_by(store.snapshot().read, rules), quotas)
    store.follow(
        __name__,
        lambda snapshot: _register_temp_views(
            RaceData.read_by(snapshot.read).by_table_name()
        ),
    )


def _register_temp_views(dfs_by_name: dict[str, DataFrame]) -> None:
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)


def _iter_view_definitions(
    qualify_name: Callable[[str], str], rules: Rules, roster_columns: Sequence[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield each view's name, query and description. Each query resolves a table only once."""
    min_stages_condition = f"count(DISTINCT stage) >= {rules.min_stages or 0:d}"
    settings = {
        "penalty_us": f"{int(rules.missing_time_s * SECOND_US)}L",
        "bonus_type": quote_sql_string(rules.bonus_type),
        "match_award_type": bool(rules.match_award_type),
        "enough_stages": min_stages_condition if rules.min_stages else "true",
        "recency": (
            "struct(entry_id, record_no)"
            if "record_no" in roster_columns
            else "entry_id"
        ),
    }
    templates = {
        table: f"SELECT * FROM {qualify_name(table)}\n" for table in BASE_TABLES
    }
    templates |= {
        path.stem: path.read_text(encoding="utf-8")
        for path in _VIEW_SQL_DIR.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> Iterator[str]:
        for placeholder in re.findall(r"\{(\w+)\}", templates[name]):
            if placeholder not in settings:
                yield from resolve_dependencies(placeholder)
        yield name

    substitutions = settings | {name: f"_{name}" for name in templates}
    for view in VIEW_MEASURES:
        ctes = ", ".join(
            f"_{name} AS (\n{templates[name]})"
            for name in dict.fromkeys(resolve_dependencies(view))
        )
        description = templates[view].partition("\n")[0].removeprefix("-- ")
        yield view, f"WITH {ctes.format_map(substitutions)}\nSELECT * FROM _{view}", description
