"""Streaming jobs that maintain live results, standings and points during a race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators import awards, ordered, teams, times
from velotally.operators.feed import (
    apply_corrections,
    current_results,
    get_latest_messages,
)
from velotally.operators.joins import RowFilter, attach, build_race_filter
from velotally.operators.roster import attach_roster
from velotally.race_data import RaceData
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import (
    CLASSIFICATION_KEYS,
    COMPETITION_KEYS,
    STAGE_CATEGORY_KEYS,
    RACE_KEYS,
    RESULT_KEYS,
    STAGE_KEYS,
)
from velotally.sources.store import Commit
from velotally.streaming.sink import StreamingJob


def _upsert_latest_messages(
    batch: DataFrame, commit: Commit, table: str, race_filter: RowFilter
) -> DataFrame:
    """Upsert and return the latest message for each result key in the batch.

    Withdrawals are stored as tombstones, so that an older message cannot restore a result.
    """
    incoming = get_latest_messages(batch)
    existing = race_filter(commit.read(table, like=incoming)).join(
        incoming, RESULT_KEYS, "left_semi"
    )
    return commit.upsert(
        table, get_latest_messages(incoming.unionByName(existing)), RESULT_KEYS
    )


def keep_current_results(feed: DataFrame) -> StreamingJob:
    """Build the job that maintains ``current_results``: the current result per rider and stage."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        latest = _upsert_latest_messages(
            batch, commit, "current_results_messages", build_race_filter(batch)
        )
        commit.replace(
            "current_results", current_results(latest), latest.select(*RESULT_KEYS)
        )

    return StreamingJob("current_results", feed, process_batch)


def keep_live_standings(feed: DataFrame, data: RaceData) -> StreamingJob:
    """Build the job that maintains ``live_standings``: stored results merged with the feed, ranked per race."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        race_filter = build_race_filter(batch)
        affected_races = _upsert_latest_messages(
            batch, commit, "live_standings_messages", race_filter
        ).select(*RACE_KEYS)
        stored = data.narrowed(race_filter)
        latest = race_filter(commit.read("live_standings_messages"))
        totals = times.compute_classification_times(
            stored.with_results(apply_corrections(stored.results, latest))
        ).select(*CLASSIFICATION_KEYS, "bib", "results", "time_us")
        ranked = ordered.add_row_numbers(
            totals, CLASSIFICATION_KEYS, times.TIME_SORT_COLUMNS
        )
        columns = [*CLASSIFICATION_KEYS, "pos", "bib", "results", "time_us"]
        commit.replace("live_standings", ranked.select(*columns), affected_races)

    return StreamingJob("live_standings", feed, process_batch)


def keep_stage_team_standings(
    feed: DataFrame, roster: DataFrame, quotas: DataFrame, rules: Rules = DEFAULT_RULES
) -> StreamingJob:
    """Build the job that maintains ``stage_team_standings``: teams ranked per stage by their summed best times."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        race_filter = build_race_filter(batch)
        affected_stages = (
            _upsert_latest_messages(batch, commit, "stage_team_messages", race_filter)
            .select(*STAGE_KEYS)
            .distinct()
        )
        latest = attach(
            race_filter(commit.read("stage_team_messages")),
            affected_stages,
            STAGE_KEYS,
            "left_semi",
        )
        results = times.penalize_missing_time(current_results(latest), rules)
        top_results = teams.top_n_per_stage(
            attach_roster(results, race_filter(roster), ["team"]), quotas
        )
        totals = teams.aggregate_team_times(
            top_results, rules.full_teams_only, [*STAGE_CATEGORY_KEYS, "team"]
        )
        ranked = ordered.add_row_numbers(
            totals, STAGE_CATEGORY_KEYS, ["time_us", "team"]
        )
        columns = [*STAGE_CATEGORY_KEYS, "team", "pos", "counted", "time_us"]
        commit.replace("stage_team_standings", ranked.select(*columns), affected_stages)

    return StreamingJob("stage_team_standings", feed, process_batch)


def keep_points_totals(
    placings: DataFrame,
    schedule: DataFrame,
    roster: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> StreamingJob:
    """Build the job that maintains ``points_totals`` by adding each batch's credits to the riders' totals."""
    entrant_keys = [*COMPETITION_KEYS, "bib"]

    def sum_credits(credits: DataFrame) -> DataFrame:
        return credits.groupBy(*entrant_keys).agg(
            *(F.sum(name).alias(name) for name in ("awards", "points"))
        )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        race_filter = build_race_filter(batch)
        earned_credits = awards.aggregate_earned_credits(
            race_filter(schedule), batch, rules
        )
        increments = attach_roster(
            sum_credits(earned_credits.withColumnRenamed("credit", "points")),
            race_filter(roster),
        )
        increments = increments.select(*entrant_keys, "awards", "points")
        existing = race_filter(commit.read("points_totals", like=increments)).join(
            increments, entrant_keys, "left_semi"
        )
        commit.upsert(
            "points_totals", sum_credits(increments.unionByName(existing)), entrant_keys
        )

    return StreamingJob("points_totals", placings, process_batch)
