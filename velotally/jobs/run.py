"""End-to-end pipeline from raw files to rankings, run as resumable steps."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from velotally.jobs import load, reports, rosters
from velotally.race_data import RaceData
from velotally.rules import DEFAULT_RULES, Rules
from velotally.sources.inbox import MISPLACED_FILES, Inbox
from velotally.sources.scratch import scratch_scope
from velotally.sources.store import Store
from velotally.sources.workbook_export import Margins

log = logging.getLogger(__name__)

SETUP_TABLES = ("race_stages", "category_maps", "races", "team_quotas")
LOAD_STEPS = ("rosters", "workbooks")
REPORT_STEPS = ("standings", "publish")
# The table where each step records rejected input.
ERROR_TABLE_BY_STEP = {
    "rosters": "roster_quarantine",
    "workbooks": "load_problems",
    "standings": "unknown_team_methods",
}
# The table where each step records warnings that are worth reviewing but are not errors.
WARNING_TABLE_BY_STEP = {
    "workbooks": load.ABSENT_HEADERS_TABLE,
    "publish": "outdated_report_files",
}


@dataclass(frozen=True)
class RaceSetup:
    """Race configuration that the organiser provides before any files are ingested.

    The load steps need only the ``race_stages`` and ``category_maps`` tables.
    """

    race_stages: DataFrame
    category_maps: DataFrame
    races: DataFrame | None = None
    team_quotas: DataFrame | None = None
    rules: Rules = DEFAULT_RULES
    margins: Margins = field(default_factory=Margins)
    roster_formats: Sequence[str] = ("csv",)


def stored_race_data(store: Store, rules: Rules = DEFAULT_RULES) -> RaceData:
    """Read the four loaded tables from a single consistent snapshot."""
    return RaceData.read_by(store.snapshot().read, rules)


def run_races(
    setup: RaceSetup,
    inbox: Inbox | None,
    store: Store,
    steps: Sequence[str],
    run_id: str,
    data_loader: Callable[[], RaceData] | None = None,
) -> dict:
    """Run the selected ``steps`` of the pipeline: load the inbox files, rank and publish.

    Standings are computed from the loaded tables unless ``data_loader`` supplies other data.
    """

    def load_rosters() -> None:
        exports = inbox.exports.filter(
            inbox.exports.file_format.isin(*setup.roster_formats)
        )
        rosters.ingest_roster(exports, setup.category_maps, store)
        store.replace_table(MISPLACED_FILES, inbox.misplaced)

    def load_workbooks() -> None:
        roster = store.read("riders")
        load.ingest_race_workbooks(
            inbox.uploads,
            roster,
            setup.race_stages,
            setup.category_maps,
            store,
            setup.rules,
        )

    def compute_standings() -> None:
        data = data_loader() if data_loader else stored_race_data(store, setup.rules)
        reports.store_standings(data, setup.races, setup.team_quotas, store)

    step_fns = {
        "rosters": load_rosters,
        "workbooks": load_workbooks,
        "standings": compute_standings,
        "publish": lambda: reports.publish_workbooks(setup.races, store, setup.margins),
    }
    return run_steps(store, run_id, {name: step_fns[name] for name in steps})


def run_steps(
    store: Store, run_id: str, steps: Mapping[str, Callable[[], str | None]]
) -> dict:
    """Run steps in order, and record and return each one's outcome and duration.

    If the store's last run had the same ``run_id``, its finished steps are skipped. A run can be
    interrupted after a step finishes but before that is recorded, so every step must be idempotent.
    """
    last_run = store.snapshot().marks.get("run", {})
    step_results = last_run["steps"] if last_run.get("id") == run_id else {}
    for name, step_fn in steps.items():
        if step_results.get(name, {}).get("outcome") == "finished":
            log.info("step %s of run %s is already finished", name, run_id)
            continue
        start_time = time.monotonic()
        result = {"outcome": "failed"}
        try:
            with scratch_scope():
                result = {"outcome": "finished", "output": step_fn()}
        finally:
            step_results[name] = {**result, "seconds": time.monotonic() - start_time}
            log.info("step %s of run %s: %s", name, run_id, step_results[name])
            with store.commit() as commit:
                commit.marks["run"] = {"id": run_id, "steps": step_results}
    return step_results
