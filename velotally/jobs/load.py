"""Load sheets into the results, schedule and placings tables.

Sheets are validated before anything is written, and failures are stored with their reason. Loads
are idempotent because they replace entire races.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.jobs.rosters import get_latest_files
from velotally.operators import grid, placing_sheets, result_sheets, schedule_sheets
from velotally.operators.columns import union_sources
from velotally.operators.joins import attach
from velotally.parallel import run_concurrently
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import (
    AWARD_SCHEDULE_SCHEMA,
    FILE_KEYS,
    LOADED_RESULTS_SCHEMA,
    RACE_KEYS,
    SHEET_KEYS,
    conform_to_schema,
    conform_with_nulls,
)
from velotally.sources.scratch import materialize
from velotally.sources.store import Commit, Store
from velotally.sources.workbook_scan import UPLOAD_COLUMNS, read_workbooks, scan_uploads

UPLOAD_ORDER = ["uploaded_at", "upload_id"]
# Reasons for rejecting a race, most severe first.
REJECTION_REASONS = ["unreadable", "missing_file", "no_roster", "invalid"]
LOADED = "loaded"
ABSENT_HEADERS_TABLE = "absent_headers"


def evolve_results_schema(commit: Commit, results: DataFrame) -> DataFrame:
    """Evolve ``stage_results`` to the extra columns of ``results`` and return conformed results.

    The table is only rewritten when the rules' ``result_columns`` change. Races that are not
    reloaded get null in any column that was added or changed type.
    """
    existing = commit.read("stage_results", like=results)
    base_fields = (
        field for field in existing.schema if field.name in LOADED_RESULTS_SCHEMA.names
    )
    extra_fields = (
        field
        for field in results.schema
        if field.name not in LOADED_RESULTS_SCHEMA.names
    )
    conformed = conform_with_nulls(results, StructType([*base_fields, *extra_fields]))
    if schema_diff := set(existing.dtypes) ^ set(conformed.dtypes):
        compatible_df = existing.drop(*(name for name, _ in schema_diff))
        commit.overwrite(
            "stage_results", conform_with_nulls(compatible_df, conformed.schema)
        )
    return conformed


def replace_races(
    commit: Commit, tables: Mapping[str, DataFrame], races: DataFrame
) -> None:
    """Replace the given races in each of ``tables``, which must include ``stage_results``."""
    results = evolve_results_schema(commit, tables["stage_results"])
    commit.replace_all({**tables, "stage_results": results}, races.select(*RACE_KEYS))


def ingest_cells(uploads: DataFrame, store: Store) -> None:
    """Write the cells of all uploads to ``workbook_cells`` and record the unreadable files.

    Cells are written as they are parsed. Cells from corrupt files are deleted in the same commit.
    """
    upload_ids = uploads.select("upload_id")
    with store.commit() as commit:
        cells = commit.replace("workbook_cells", scan_uploads(uploads), upload_ids)
        errors = cells.dropna(subset="error").select(*UPLOAD_COLUMNS, "error")
        unreadable = commit.replace("unreadable_workbooks", errors, upload_ids)
        commit.replace("workbook_cells", cells.limit(0), unreadable.select("upload_id"))


def ingest_results(
    cells: DataFrame,
    race_stages: DataFrame,
    category_maps: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Load valid timing sheets into ``stage_results`` and quarantine the rest.

    ``absent_headers`` lists the rules' extra columns that are missing from all of a race's sheets.
    """
    result_rows = materialize(
        result_sheets.read_result_sheets(cells, category_maps, rules)
    )
    tables = {
        "stage_results": result_sheets.stage_results(result_rows, race_stages, rules),
        "result_quarantine": result_sheets.faulty_sheets(result_rows, race_stages),
        ABSENT_HEADERS_TABLE: result_sheets.absent_headers(result_rows, rules),
    }
    with store.commit() as commit:
        replace_races(commit, tables, result_rows)


def retry_quarantined_sheets(
    cells: DataFrame,
    race_stages: DataFrame,
    category_maps: DataFrame,
    store: Store,
    rules: Rules,
) -> None:
    """Reprocess the sheets in ``result_quarantine``, usually after adding headers to the rules.

    Sheets that now pass are appended and removed from quarantine in one commit, so a retry never
    creates duplicates. The rest stay quarantined with an updated reason.
    """
    with store.commit() as commit:
        quarantined_cells = attach(
            cells, commit.read("result_quarantine"), SHEET_KEYS, "left_semi"
        )
        result_rows = materialize(
            result_sheets.read_result_sheets(quarantined_cells, category_maps, rules)
        )
        invalid_sheets = result_sheets.faulty_sheets(result_rows, race_stages)
        commit.replace(
            "result_quarantine", invalid_sheets, result_rows.select(*SHEET_KEYS)
        )
        recovered = result_sheets.stage_results(result_rows, race_stages, rules)
        commit.append("stage_results", evolve_results_schema(commit, recovered))


def ingest_schedule(
    cells: DataFrame, race_stages: DataFrame, category_maps: DataFrame, store: Store
) -> None:
    """Load valid award matrices into ``award_schedule`` and quarantine the rest."""
    schedule_cells = materialize(grid.filter_by_book_kind(cells, "schedule"))
    schedule = schedule_sheets.award_schedule(
        schedule_cells, race_stages, category_maps
    )
    tables = {
        "award_schedule": conform_to_schema(schedule, AWARD_SCHEDULE_SCHEMA),
        "schedule_quarantine": schedule_sheets.faulty_sheets(
            schedule_cells, race_stages
        ),
    }
    store.replace_all(tables, schedule_cells.select(*RACE_KEYS))


def ingest_placings(cells: DataFrame, roster: DataFrame, store: Store) -> None:
    """Load valid award sheets into ``award_placings`` and quarantine the rest."""
    placing_rows = materialize(placing_sheets.read_placing_sheets(cells, roster))
    tables = {
        "award_placings": placing_sheets.award_placings(placing_rows),
        "placing_quarantine": placing_sheets.find_invalid_sheets(placing_rows),
        "unknown_transponders": placing_sheets.unknown_transponders(placing_rows),
    }
    store.replace_all(tables, placing_rows.select(*RACE_KEYS))


def reload_races(
    cells: DataFrame,
    race_stages: DataFrame,
    category_maps: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace the stored results of every race whose timing sheets are all valid.

    Unlike in :func:`ingest_results`, a single invalid sheet causes its entire race to be skipped.
    Invalid sheets are listed in ``result_quarantine``. Returns the races that were replaced.
    """
    result_rows = materialize(
        result_sheets.read_result_sheets(cells, category_maps, rules)
    )
    new_results = result_sheets.stage_results(result_rows, race_stages, rules)
    with store.commit() as commit:
        invalid_sheets = result_sheets.faulty_sheets(result_rows, race_stages)
        quarantined = commit.replace(
            "result_quarantine", invalid_sheets, result_rows.select(*RACE_KEYS)
        )
        valid_results = attach(
            new_results,
            quarantined.select(*RACE_KEYS).distinct(),
            RACE_KEYS,
            "left_anti",
        )
        conformed = evolve_results_schema(commit, valid_results)
        written = commit.replace(
            "stage_results", conformed, valid_results.select(*RACE_KEYS)
        )
    return written.select(*RACE_KEYS).distinct()


def ingest_race_workbooks(
    uploads: DataFrame,
    roster: DataFrame,
    race_stages: DataFrame,
    category_maps: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Atomically load each race's latest workbooks into all three tables.

    Writes one row per race to ``load_outcomes`` and every rejection reason to ``load_problems``.
    A rejected race keeps its existing rows.
    """
    cells, unreadable = read_workbooks(
        get_latest_files(uploads, FILE_KEYS, UPLOAD_ORDER)
    )
    validation = validate_workbooks(
        cells, unreadable, roster, race_stages, category_maps, rules
    )
    races = validation.files.select(*RACE_KEYS).distinct()
    with store.commit() as commit:
        problems = commit.replace("load_problems", validation.problems, races)
        outcomes = commit.upsert(
            "load_outcomes", _build_load_outcomes(races, problems), RACE_KEYS
        )
        valid_races = outcomes.filter(F.col("outcome") == LOADED).select(*RACE_KEYS)
        valid_tables = {
            name: attach(df, valid_races, RACE_KEYS, "left_semi")
            for name, df in validation.tables.items()
        }
        replace_races(commit, valid_tables, valid_races)


@dataclass(frozen=True)
class WorkbookValidation:
    """The result of parsing and validating workbooks, before anything is stored.

    Attributes:
        files: The race, name and kind of each workbook.
        problems: Every reason to reject a race, with its ``outcome``.
        tables: The results, schedule and placings from valid sheets, plus the missing headers.
    """

    files: DataFrame
    problems: DataFrame
    tables: dict[str, DataFrame]


def validate_workbooks(
    upload_cells: DataFrame,
    unreadable: DataFrame,
    roster: DataFrame,
    race_stages: DataFrame,
    category_maps: DataFrame,
    rules: Rules = DEFAULT_RULES,
    still_on: bool = False,
    files: DataFrame | None = None,
) -> WorkbookValidation:
    """Parse and validate workbook cells, given one upload per file.

    With ``still_on``, races are treated as in progress and need only one result file. Passing the
    parsed ``files`` avoids an extra scan of the cells to derive them.
    """
    cells = upload_cells.drop(*UPLOAD_ORDER)
    if files is None:
        files = union_sources(cells, unreadable)
    result_rows, placing_rows, schedule_cells, received_files = run_concurrently(
        cells.sparkSession,
        lambda: materialize(
            result_sheets.read_result_sheets(cells, category_maps, rules)
        ),
        lambda: materialize(placing_sheets.read_placing_sheets(cells, roster)),
        lambda: materialize(
            grid.filter_by_book_kind(cells, "schedule").hint("rebalance")
        ),
        lambda: materialize(files.select(*FILE_KEYS, "book_kind").distinct()),
    )

    races = received_files.select(*RACE_KEYS).distinct()
    problems_by_reason = {
        "unreadable": unreadable.select(*FILE_KEYS, F.col("error").alias("problem")),
        "missing_file": _find_missing_files(
            received_files, races, race_stages, still_on
        ),
        "no_roster": races.join(
            roster.select(*RACE_KEYS).distinct(), RACE_KEYS, "left_anti"
        ),
        "invalid": union_sources(
            result_sheets.faulty_sheets(result_rows, race_stages),
            schedule_sheets.faulty_sheets(schedule_cells, race_stages),
            placing_sheets.find_invalid_sheets(placing_rows),
        ),
    }
    schedule = schedule_sheets.award_schedule(
        schedule_cells, race_stages, category_maps
    )
    tables = {
        "stage_results": result_sheets.stage_results(result_rows, race_stages, rules),
        "award_schedule": conform_to_schema(schedule, AWARD_SCHEDULE_SCHEMA),
        "award_placings": placing_sheets.award_placings(placing_rows),
        ABSENT_HEADERS_TABLE: result_sheets.absent_headers(result_rows, rules),
    }
    problem_dfs = (
        problems_by_reason[reason].withColumn("outcome", F.lit(reason))
        for reason in REJECTION_REASONS
    )
    return WorkbookValidation(received_files, union_sources(*problem_dfs), tables)


def _find_missing_files(
    received_files: DataFrame, races: DataFrame, race_stages: DataFrame, still_on: bool
) -> DataFrame:
    """Find missing workbooks. A race requires a schedule, placings and results for every stage."""
    required_kinds = races.withColumn(
        "book_kind", F.explode(F.lit(["schedule", "placings"]))
    )
    stage_files = race_stages.join(races, RACE_KEYS).select(
        *FILE_KEYS, F.lit("results").alias("book_kind")
    )
    if still_on:
        received_results = received_files.join(
            stage_files, stage_files.columns, "left_semi"
        )
        stage_files = stage_files.join(received_results, RACE_KEYS, "left_anti")
    missing_dfs = (
        required.join(received_files, required.columns, "left_anti")
        for required in (required_kinds, stage_files)
    )
    problem = F.format_string("no %s workbook", "book_kind")
    return union_sources(*missing_dfs).select(*FILE_KEYS, problem.alias("problem"))


def _build_load_outcomes(races: DataFrame, problems: DataFrame) -> DataFrame:
    severity_rank = F.array_position(F.lit(REJECTION_REASONS), F.col("outcome"))
    most_severe = problems.groupBy(*RACE_KEYS).agg(
        F.min_by("outcome", severity_rank).alias("outcome")
    )
    return races.join(most_severe, RACE_KEYS, "left").fillna({"outcome": LOADED})


def load_summary(store: Store) -> DataFrame:
    """Return each race's latest load outcome, with row counts and control totals per table."""
    snapshot = store.snapshot()
    # Table name -> (row count alias, column to sum, sum alias).
    control_specs = {
        "stage_results": ("result_rows", "time_us", "time_us"),
        "award_schedule": ("schedule_rows", "credit", "credits"),
        "award_placings": ("placing_rows", "bib", "bib_sum"),
    }
    summary = snapshot.read("load_outcomes")
    for table, (count_alias, value_col, sum_alias) in control_specs.items():
        per_race = snapshot.read(table).groupBy(*RACE_KEYS)
        summary = summary.join(
            per_race.agg(
                F.count("*").alias(count_alias), F.sum(value_col).alias(sum_alias)
            ),
            RACE_KEYS,
            "left",
        )
    count_cols, _, sum_cols = zip(*control_specs.values())
    return summary.select(*RACE_KEYS, "outcome", *count_cols, *sum_cols).fillna(0)
