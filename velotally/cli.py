"""Load, rank and publish cycling stage races."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.jobs import (
    consolidate,
    database_copy,
    interim,
    load,
    reports,
    rosters,
    run,
    scoped,
    upkeep,
)
from velotally.operators import views
from velotally.operators.standings import individual_standings
from velotally.plans.catalog import all_queries
from velotally.race_data import SCORED_TABLES, RaceData
from velotally.schemas import (
    AWARD_PLACINGS_SCHEMA,
    FILE_KEYS,
    RACE_KEYS,
    RESULT_FEED_SCHEMA,
    STAGE_KEYS,
)
from velotally.settings import Settings
from velotally.sources.archive import read_race_data, read_table, read_tables
from velotally.sources.inbox import MISPLACED_FILES, Inbox
from velotally.sources.store import Store
from velotally.sources.workbook_scan import read_workbooks
from velotally.streaming import live_results, monitors, uploads
from velotally.streaming.replay import read_parquet_stream
from velotally.streaming.sink import StreamingJob

MAX_DISPLAY_ROWS = 50
EXIT_SOME_REJECTED = 3


class CommandContext:
    """Shared resources for a CLI command. The race setup and inputs are loaded lazily."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.archive = getattr(args, "archive", None)
        settings = Settings.read(args.settings) if args.settings else Settings()
        self.settings = replace(
            settings, setup_folder=settings.setup_folder or self.archive
        )
        self.spark = self.settings.session()
        self.store = Store(self.spark, args.output)

    @cached_property
    def setup(self) -> run.RaceSetup:
        return self.settings.setup(self.spark)

    def full_setup(self) -> run.RaceSetup:
        """Return the setup, or exit if no races are configured, to avoid writing empty tables."""
        if not (self.settings.races or self.settings.setup_folder):
            raise SystemExit(
                "this command needs --settings with [[races]] or a setup_folder"
            )
        return self.setup

    def data(self) -> RaceData:
        """Read the tables to score from the database or archive if specified, else the store."""
        if getattr(self.args, "from_database", False):
            database = self.settings.open_database()
            return database_copy.read_race_data(self.spark, database, self.setup.rules)
        if self.archive:
            return read_race_data(self.spark, self.archive, self.setup.rules)
        store_path = getattr(self.args, "loaded", None) or self.args.output
        return run.stored_race_data(Store(self.spark, store_path), self.setup.rules)

    @cached_property
    def inbox(self) -> Inbox | None:
        input_dir = getattr(self.args, "input", None)
        return Inbox(self.spark, input_dir) if input_dir else None

    def feed(self) -> DataFrame:
        return read_parquet_stream(self.spark, self.args.input, RESULT_FEED_SCHEMA)


def _list(call: CommandContext, table: str, races: DataFrame | None = None) -> bool:
    """Print a table's row count and first rows, optionally for given races. Return True if any."""
    df = call.store.read(table)
    if races is not None:
        df = df.join(races, RACE_KEYS, "left_semi")
    if row_count := df.count():
        print(
            f"{table}: {row_count} rows, stored under {call.store.folder.path(table)}"
        )
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    return row_count > 0


def _run_steps(call: CommandContext, steps: Sequence[str]) -> int:
    setup = call.full_setup()
    run_id = call.args.run_id or uuid.uuid4().hex[:8]
    print(f"run {run_id}; if it stops, resume it with --run-id {run_id}")
    step_results = run.run_races(
        setup, call.inbox, call.store, steps, run_id, call.data
    )
    for name in steps:
        step = step_results[name]
        print(
            f"{name}: {step['outcome']} in {step['seconds']:.1f} s {step['output'] or ''}"
        )
    races = call.inbox.races if call.inbox else setup.races
    error_flags = [
        _list(call, run.ERROR_TABLE_BY_STEP[name], races)
        for name in steps
        if name in run.ERROR_TABLE_BY_STEP
    ]
    if call.inbox:
        error_flags.append(_list(call, MISPLACED_FILES))
    for name in (name for name in steps if name in run.WARNING_TABLE_BY_STEP):
        _list(call, run.WARNING_TABLE_BY_STEP[name], races)
    return EXIT_SOME_REJECTED if any(error_flags) else 0


def run_all(call: CommandContext) -> int:
    """Load rosters and workbooks, rank the races and publish their workbooks."""
    return _run_steps(call, [*run.LOAD_STEPS, *run.REPORT_STEPS])


def run_interim(call: CommandContext) -> int:
    """Compute daily standings for in-progress races and publish each race's latest valid run."""
    interim.run_interim(call.full_setup(), call.inbox, call.store)
    call.store.replace_table(MISPLACED_FILES, call.inbox.misplaced)
    _list(call, "pending_stages", call.inbox.races)
    error_flags = [
        _list(call, "rejected_runs", call.inbox.races),
        _list(call, MISPLACED_FILES),
    ]
    return EXIT_SOME_REJECTED if any(error_flags) else 0


def load_rosters(call: CommandContext) -> int:
    """Load each race's latest registration export."""
    return _run_steps(call, ["rosters"])


def load_all(call: CommandContext) -> int:
    """Load rosters, results, schedules and placings."""
    return _run_steps(call, run.LOAD_STEPS)


def report(call: CommandContext) -> int:
    """Rank the races and publish their individual, points and team workbooks."""
    return _run_steps(call, run.REPORT_STEPS)


def rank(call: CommandContext) -> None:
    """Compute standings from the four tables in --input, keying races by the configured scope."""
    input_dir = call.args.input
    tables = {
        name: call.spark.read.parquet(f"{input_dir}/{name}.parquet")
        for name in SCORED_TABLES
    }
    scope = scoped.Scope(call.settings.scope)
    scoped.store_standings(
        tables, call.setup.team_quotas, scope, call.store, call.setup.rules
    )
    _list(call, scoped.STANDINGS)


def consolidate_sources(call: CommandContext) -> int:
    """Load each race from its preferred source: --input, or the cells or tables in --archive."""
    cells, feed = read_tables(call.spark, call.archive, "sheet_cells", "result_feed")
    setup = call.full_setup()
    sources = consolidate.Sources(call.inbox, cells, call.data(), feed)
    consolidate.consolidate(setup, sources, call.store)
    empty_stages = consolidate.stage_inventory(setup, call.store).filter(
        F.col("result_rows") == 0
    )
    call.store.replace_table(
        "stages_without_results", empty_stages.select(*STAGE_KEYS, "source")
    )
    _list(call, "stages_without_results")
    error_flags = [_list(call, consolidate.REJECTED), _list(call, MISPLACED_FILES)]
    return EXIT_SOME_REJECTED if any(error_flags) else 0


def templates(call: CommandContext) -> None:
    """Write blank award workbooks from the award matrices in --input or in --archive."""
    if call.args.input:
        schedule_uploads = call.inbox.uploads.filter(F.col("book_kind") == "schedule")
        cells, unreadable = read_workbooks(
            rosters.get_latest_files(schedule_uploads, FILE_KEYS, load.UPLOAD_ORDER)
        )
        call.store.replace_table("unreadable_matrices", unreadable)
        _list(call, "unreadable_matrices")
    else:
        cells = read_table(call.spark, call.archive, "sheet_cells")
    setup = call.full_setup()
    print(
        reports.publish_templates(
            cells.drop("upload_id"), setup.race_stages, setup.category_maps, call.store
        )
    )


def export_csv(call: CommandContext) -> None:
    """Write the general classification as one CSV file per race and category."""
    data = call.data()
    print(reports.publish_csv(individual_standings(data), data.results, call.store))


def export_cards(call: CommandContext) -> None:
    """Write one JSON result card per rider."""
    print(reports.publish_cards(call.data(), call.store))


def copy_to_database(call: CommandContext) -> None:
    """Overwrite the four scored tables in the configured database and verify the copy."""
    database = call.settings.open_database()
    tables = call.data().by_table_name()
    database_copy.replace_tables(tables, database)
    database_copy.verify_copies(tables, database)


def backfill(call: CommandContext) -> None:
    """Backfill the general classification by season, skipping complete seasons."""
    seasons = range(call.args.from_season, call.args.to_season + 1)
    races = call.full_setup().races
    print("stored", upkeep.backfill_standings(call.data(), races, call.store, seasons))


def merge_feed(call: CommandContext) -> None:
    """Merge a folder of timing messages into the loaded results."""
    upkeep.merge_corrections(
        call.spark.read.schema(RESULT_FEED_SCHEMA).parquet(call.args.input), call.store
    )


def compact(call: CommandContext) -> None:
    """Compact stored tables, dropping superseded rows to speed up reads."""
    for table in call.args.tables:
        call.store.compact(table)


def sql(call: CommandContext) -> None:
    """Run a SQL statement on the four tables and nine views, and save the result as 'answer'."""
    views.register_standings_views(call.data(), call.setup.team_quotas)
    call.store.replace_table("answer", call.spark.sql(call.args.statement))
    _list(call, "answer")


def create_views(call: CommandContext) -> None:
    """Register an archive's tables and the scoring views in the catalog for all sessions."""
    views.register_archive_views(
        call.spark, call.archive, call.args.database, call.setup.rules
    )


def query(call: CommandContext) -> None:
    """Run a predefined query on an archive and save the result under the query's name."""
    query_fn = all_queries()[call.args.name]
    query_kwargs = (
        {"store": call.store}
        if "store" in inspect.signature(query_fn).parameters
        else {}
    )
    call.store.replace_table(
        call.args.name, query_fn(call.spark, call.archive, **query_kwargs)
    )
    _list(call, call.args.name)


STREAMS: dict[str, Callable[[CommandContext], StreamingJob]] = {
    "uploads": lambda call: uploads.keep_stage_results(
        call.args.input,
        call.full_setup().race_stages,
        call.setup.category_maps,
        call.setup.rules,
    ),
    "results": lambda call: live_results.keep_current_results(call.feed()),
    "standings": lambda call: live_results.keep_live_standings(
        call.feed(), call.data()
    ),
    "teams": lambda call: live_results.keep_stage_team_standings(
        call.feed(), call.data().roster, call.setup.team_quotas, call.setup.rules
    ),
    "points": lambda call: live_results.keep_points_totals(
        read_parquet_stream(call.spark, call.args.input, AWARD_PLACINGS_SCHEMA),
        call.data().schedule,
        call.data().roster,
        call.setup.rules,
    ),
    "archive": lambda call: monitors.keep_feed_archive(call.feed()),
    "activity": lambda call: monitors.keep_feed_activity(call.feed()),
    "sessions": lambda call: monitors.keep_timing_sessions(call.feed()),
    "alerts": lambda call: monitors.keep_roster_alerts(call.feed(), call.data().roster),
    "unconfirmed": lambda call: monitors.keep_unconfirmed_results(call.feed()),
}


def watch(call: CommandContext) -> None:
    """Stream incoming workbooks, timing messages or placings into the stored tables."""
    STREAMS[call.args.stream](call).start(
        call.store, call.args.every
    ).awaitTermination()


_INPUT_ARG = ("--input", {"required": True, "help": "the folder of incoming files"})
_ARCHIVE_ARG = (
    "--archive",
    {"help": "use this folder of Parquet tables, not the loaded ones"},
)
_FROM_DATABASE_ARG = (
    "--from-database",
    {"action": "store_true", "help": "score the [database]"},
)
_RUN_ID_ARG = ("--run-id", {"help": "resume the run with this id"})

# Maps each command name to its handler and command-specific arguments.
COMMANDS = {
    "run": (run_all, [_INPUT_ARG, _RUN_ID_ARG]),
    "interim": (run_interim, [_INPUT_ARG]),
    "load-rosters": (load_rosters, [_INPUT_ARG, _RUN_ID_ARG]),
    "load": (load_all, [_INPUT_ARG, _RUN_ID_ARG]),
    "report": (report, [_ARCHIVE_ARG, _FROM_DATABASE_ARG, _RUN_ID_ARG]),
    "rank": (rank, [_INPUT_ARG]),
    "consolidate": (
        consolidate_sources,
        [_INPUT_ARG, ("--archive", {"required": True})],
    ),
    "templates": (
        templates,
        [("--input", {"help": "the folder of incoming files"}), _ARCHIVE_ARG],
    ),
    "export-csv": (export_csv, [_ARCHIVE_ARG]),
    "export-cards": (export_cards, [_ARCHIVE_ARG]),
    "copy-to-database": (copy_to_database, [_ARCHIVE_ARG]),
    "backfill": (
        backfill,
        [
            _ARCHIVE_ARG,
            *(
                (name, {"type": int, "required": True})
                for name in ("--from-season", "--to-season")
            ),
        ],
    ),
    "merge-feed": (merge_feed, [_INPUT_ARG]),
    "compact": (compact, [("tables", {"nargs": "+"})]),
    "sql": (sql, [("statement", {}), _ARCHIVE_ARG]),
    "create-views": (
        create_views,
        [
            ("--archive", {"required": True}),
            ("--database", {"help": "if not the current one"}),
        ],
    ),
    "query": (
        query,
        [
            ("name", {"choices": sorted(all_queries()), "metavar": "name"}),
            ("--archive", {"required": True}),
        ],
    ),
    "watch": (
        watch,
        [
            ("stream", {"choices": list(STREAMS)}),
            _INPUT_ARG,
            _ARCHIVE_ARG,
            (
                "--loaded",
                {"help": "the output folder of the load, if it is another one"},
            ),
            (
                "--every",
                {"help": "keep running at this interval, such as '10 seconds'"},
            ),
        ],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="velotally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument("--settings", help="a TOML file")
        subparser.add_argument(
            "--output", required=True, help="the folder of stored tables and reports"
        )
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 3 if it completed but rejected some input."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action is templates and not (args.input or args.archive):
        parser.error("templates needs --input or --archive")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("velotally").setLevel(logging.INFO)
    return args.action(CommandContext(args)) or 0
