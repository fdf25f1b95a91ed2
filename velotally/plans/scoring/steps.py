"""Intermediate scoring steps, for tracing how a standing was computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.operators import awards, columns, feed, ordered, roster, teams, times
from velotally.operators.joins import attach
from velotally.schemas import (
    CLASSIFICATION_KEYS,
    STAGE_CATEGORY_KEYS,
    RACE_KEYS,
    RESULT_KEYS,
    RIDER_KEYS,
    AWARD_SLOT_KEYS,
    TEAM_KEYS,
)
from velotally.sources.archive import read_race_data, read_table, read_tables

_RESULT_ID_COLUMNS = [*STAGE_CATEGORY_KEYS, "bib"]


def match_awards(spark: SparkSession, archive: str) -> DataFrame:
    """Join each placing to all credits scheduled for its place, including unregistered riders."""
    matched_df = awards.match_awards(
        *read_tables(spark, archive, "award_schedule", "award_placings")
    )
    return matched_df.select(
        *AWARD_SLOT_KEYS, "award_type", "entered_type", "credit", "unit", "bib"
    )


def filter_bonus_type(spark: SparkSession, archive: str) -> DataFrame:
    """Filter the matched awards to time bonuses."""
    return awards.filter_bonus_type(match_awards(spark, archive))


def points_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return each rider's total points per competition, before ranking."""
    return awards.points_totals(read_race_data(spark, archive))


def penalize_missing_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stored results with missing times replaced by the penalty time."""
    return times.penalize_missing_time(read_table(spark, archive, "stage_results"))


def attach_roster(spark: SparkSession, archive: str) -> DataFrame:
    """Join results to the roster to add the team, keeping only registered riders."""
    results, riders = read_tables(spark, archive, "stage_results", "riders")
    return roster.attach_roster(results, riders, ["team"]).select(
        *_RESULT_ID_COLUMNS, "time_us", "team"
    )


def attach_stage_best(spark: SparkSession, archive: str) -> DataFrame:
    """Add the best time and lap count of its stage and category to each result."""
    with_best_df = times.attach_stage_best(penalize_missing_time(spark, archive))
    return with_best_df.select(
        *_RESULT_ID_COLUMNS, "laps", "time_us", "best_time_us", "best_laps"
    )


def lap_adjust(spark: SparkSession, archive: str) -> DataFrame:
    """Return the results whose time is changed by the lap adjustment."""
    adjusted_df = times.add_lap_adjusted_time(attach_stage_best(spark, archive))
    return adjusted_df.filter(F.col("adjusted_us") != F.col("time_us"))


def pick_time_basis(spark: SparkSession, archive: str) -> DataFrame:
    """Return each result's effective time according to its race's ``with_laps`` setting."""
    results, races = read_tables(spark, archive, "stage_results", "races")
    effective_times_df = times.apply_time_basis(
        attach(results, races, RACE_KEYS), F.col("with_laps")
    )
    return effective_times_df.select(
        *_RESULT_ID_COLUMNS, "with_laps", "charge_us", "time_us"
    )


def stage_bonus_detail(spark: SparkSession, archive: str) -> DataFrame:
    """Join each recorded result to the rider's time bonus for that stage."""
    data = read_race_data(spark, archive)
    with_bonus_df = times.attach_stage_bonus(data.results, awards.stage_bonus(data))
    return with_bonus_df.select(*_RESULT_ID_COLUMNS, "place", "time_us", "bonus_s")


def stage_net_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return each result's time minus its stage bonus, without lap adjustment."""
    bonus_df = awards.stage_bonus(read_race_data(spark, archive))
    return times.add_stage_net_time(
        penalize_missing_time(spark, archive), bonus_df
    ).select(*_RESULT_ID_COLUMNS, "net_us")


def rider_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return each rider's total time before bonuses, with and without lap adjustment."""
    return times.gross_totals(read_race_data(spark, archive))


def overall_net_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return each rider's gross time, bonus and net ``time_us``, without lap adjustment."""
    totals = times.compute_classification_times(read_race_data(spark, archive))
    return totals.select(*RIDER_KEYS, "category", "gross_us", "bonus_s", "time_us")


def overall_with_team(spark: SparkSession, archive: str) -> DataFrame:
    """Return the net totals of registered riders, with their team."""
    riders = read_table(spark, archive, "riders")
    return teams.attach_team(overall_net_time(spark, archive), riders).select(
        *TEAM_KEYS, "bib", "time_us"
    )


def attach_quota(spark: SparkSession, archive: str) -> DataFrame:
    """Join the net totals to the team quotas, keeping only categories with a team ranking."""
    return teams.attach_quota(
        overall_with_team(spark, archive), read_table(spark, archive, "team_quotas")
    )


def top_n_overall(spark: SparkSession, archive: str) -> DataFrame:
    """Return the riders whose overall time counts toward their team's total."""
    return teams.top_n_overall(
        overall_with_team(spark, archive), read_table(spark, archive, "team_quotas")
    )


def top_n_per_stage(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stage times that count toward each team's total."""
    stage_times = teams.team_stage_times(read_race_data(spark, archive))
    return teams.top_n_per_stage(stage_times, read_table(spark, archive, "team_quotas"))


def team_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return each team's overall time before ranking, and whether it meets its quota."""
    return teams.aggregate_team_times(top_n_overall(spark, archive))


def positions(spark: SparkSession, archive: str) -> DataFrame:
    """Rank riders by total time before bonuses."""
    totals = times.rider_totals(penalize_missing_time(spark, archive))
    return ordered.add_row_numbers(
        totals.select(*CLASSIFICATION_KEYS, "bib", "gross_us"),
        CLASSIFICATION_KEYS,
        ["gross_us", "bib"],
    )


def ordered_output(spark: SparkSession, archive: str) -> DataFrame:
    """Return the net totals sorted by race, category and time."""
    return ordered.sort_output(
        overall_net_time(spark, archive),
        [*CLASSIFICATION_KEYS, *times.TIME_SORT_COLUMNS],
    )


def format_durations(spark: SparkSession, archive: str) -> DataFrame:
    """Format each recorded time for display in reports."""
    return columns.format_durations(
        read_table(spark, archive, "stage_results").select(*RESULT_KEYS, "time_us")
    )


def union_sources(spark: SparkSession, archive: str) -> DataFrame:
    """Union the stored results with the feed's current results by column name."""
    results, messages = read_tables(spark, archive, "stage_results", "result_feed")
    return columns.union_sources(
        results, feed.current_results(feed.get_latest_messages(messages))
    )
