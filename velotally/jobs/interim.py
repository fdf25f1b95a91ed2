"""Interim standings for in-progress races, with one run per race and upload date.

A run only reads files uploaded on or before its date, so later uploads never change it. Each run is
treated as a separate race, with the run ID as ``race_id``. This lets the regular jobs validate and
rank all runs in one pass, and each file is parsed once regardless of how many runs use it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.functions.durations import utc_date
from velotally.jobs import load, reports, rosters
from velotally.jobs.run import RaceSetup
from velotally.operators.joins import attach, materialize_lookup
from velotally.parallel import run_concurrently
from velotally.race_data import RaceData
from velotally.schemas import FILE_KEYS, RACE_KEYS
from velotally.sources.inbox import Inbox
from velotally.sources.roster_exports import scan_exports
from velotally.sources.scratch import materialize, scratch_scope
from velotally.sources.store import Store, create_scratch_store
from velotally.sources.workbook_scan import read_workbooks


def run_interim(setup: RaceSetup, inbox: Inbox, store: Store) -> None:
    """Load and rank every daily run, and publish each race's latest valid run.

    Writes the report lines of valid runs to ``interim_standings``, the errors of invalid runs to
    ``rejected_runs``, and the stages without results as of each run to ``pending_stages``. The four
    scored tables, the three standings tables and the workbooks reflect the latest valid run. Every
    run uses the full stage calendar.
    """
    with scratch_scope():
        upload_days = inbox.uploads.select(
            *RACE_KEYS, utc_date(F.col("uploaded_at")).alias("run_day")
        )
        runs = materialize(
            upload_days.distinct()
            .join(setup.races, RACE_KEYS, "left_semi")
            .withColumn("run", F.monotonically_increasing_id())
        )
        calendar = _expand_to_runs(setup.race_stages, runs.drop("run_day"), RACE_KEYS)
        validation, riders = _validate_runs(setup, inbox, runs, calendar)
        problems = materialize(validation.problems)
        valid_runs = materialize(
            runs.join(problems.select(F.col("race_id").alias("run")), "run", "anti")
        )
        scratch_store = _rank_runs(
            setup, {**validation.tables, "riders": riders}, valid_runs
        )

        result_files = validation.files.filter(F.col("book_kind") == "results")
        stages = calendar.join(result_files, FILE_KEYS, "left").withColumn(
            "pending", F.isnull("book_kind")
        )
        progress = stages.groupBy(*RACE_KEYS).agg(
            F.count_if(~F.col("pending")).alias("stages_ridden"),
            F.count_if("pending").alias("stages_pending"),
        )
        report_lines = reports.build_report_lines(reports.read_standings(scratch_store))
        daily_tables = {
            "interim_standings": attach(progress, report_lines, RACE_KEYS),
            "rejected_runs": problems,
            "pending_stages": stages.filter("pending").select(
                *RACE_KEYS, "stage", "stage_date"
            ),
        }
        latest_runs = valid_runs.groupBy(*RACE_KEYS).agg(
            F.max_by("run", "run_day").alias("run")
        )
        latest_tables = {
            name: _restore_race_ids(scratch_store.read(name), latest_runs)
            for name in (*validation.tables, "riders", *reports.STANDINGS_TABLES)
        }
        with store.commit() as commit:
            commit.replace_all(
                {
                    name: _restore_race_ids(df, runs)
                    for name, df in daily_tables.items()
                },
                runs.select(*RACE_KEYS),
            )
            load.replace_races(commit, latest_tables, valid_runs)
        reports.publish_workbooks(latest_runs, store, setup.margins)


def _expand_to_runs(
    df: DataFrame, run_lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Replicate each row for every run that uses it, setting ``race_id`` to the run ID."""
    return (
        attach(df, run_lookup, join_keys)
        .withColumn("race_id", F.col("run"))
        .select(*df.columns)
    )


def _restore_race_ids(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter to the given runs, restore the original ``race_id`` and add the other run columns."""
    joined = attach(df.withColumnRenamed("race_id", "run"), runs, ["run"])
    return joined.select(*dict.fromkeys([*runs.columns, *df.columns])).drop("run")


def _latest_files_per_run(
    files: DataFrame,
    runs: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the latest files for each run, keyed by path hash, and a run-to-file lookup.

    Ties on timestamp and ID are broken by taking the path that sorts last.
    """
    timestamp_col, id_col = order_cols
    eligible_files = attach(files, runs, RACE_KEYS).filter(
        utc_date(F.col(timestamp_col)) <= F.col("run_day")
    )
    latest_file_id = F.xxhash64(F.max(F.struct(*order_cols, "path"))["path"]).alias(
        id_col
    )
    run_lookup = materialize_lookup(
        eligible_files.groupBy("run", *group_cols).agg(latest_file_id).drop(*group_cols)
    )
    return (
        files.withColumn(id_col, F.xxhash64("path")).join(
            run_lookup, id_col, "left_semi"
        ),
        run_lookup,
    )


def _validate_runs(
    setup: RaceSetup, inbox: Inbox, runs: DataFrame, calendar: DataFrame
) -> tuple[load.WorkbookValidation, DataFrame]:
    """Return the workbook validation results and rosters for all runs."""

    def read_rosters() -> DataFrame:
        exports = inbox.exports.filter(F.col("file_format").isin(*setup.roster_formats))
        latest_files, run_lookup = _latest_files_per_run(
            exports, runs, [], rosters.EXPORT_ORDER
        )
        export_rows = _expand_to_runs(
            scan_exports(latest_files), run_lookup, ["export_id"]
        )
        return materialize(rosters.build_roster_rows(export_rows, setup.category_maps))

    def read_uploads() -> list[DataFrame]:
        latest_files, run_lookup = _latest_files_per_run(
            inbox.uploads, runs, ["file_name"], load.UPLOAD_ORDER
        )
        return [
            _expand_to_runs(df, run_lookup, ["upload_id"])
            for df in (latest_files, *read_workbooks(latest_files))
        ]

    riders, (files, *workbooks) = run_concurrently(
        runs.sparkSession, read_rosters, read_uploads
    )
    validation = load.validate_workbooks(
        *workbooks,
        riders,
        calendar,
        setup.category_maps,
        setup.rules,
        still_on=True,
        files=files
    )
    return validation, riders


def _rank_runs(
    setup: RaceSetup, tables: dict[str, DataFrame], valid_runs: DataFrame
) -> Store:
    """Write the tables and standings of the valid runs to a scratch store and return it."""
    store = create_scratch_store(valid_runs.sparkSession)
    races = _expand_to_runs(setup.races, valid_runs, RACE_KEYS)
    race_keys = materialize_lookup(races.select(*RACE_KEYS))
    valid_tables = {
        name: attach(df, race_keys, RACE_KEYS, "left_semi")
        for name, df in tables.items()
    }
    store.replace_all(valid_tables, race_keys)
    data = RaceData.read_by(store.read, setup.rules)
    reports.store_standings(data, races, setup.team_quotas, store)
    return store
