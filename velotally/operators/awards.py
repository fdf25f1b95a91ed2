"""Compute points and bonus seconds by joining placings to the award schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.joins import attach
from velotally.operators.roster import attach_roster
from velotally.race_data import RaceData
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import COMPETITION_KEYS, RESULT_KEYS, RIDER_KEYS, AWARD_SLOT_KEYS


def match_awards(
    schedule: DataFrame, placings_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each placing to every schedule row with the same stage, category, lap and place.

    ``award_type`` comes from the schedule and ``entered_type`` from the placing. They need not
    match unless ``rules.match_award_type`` is set, so one placing can earn two awards on one lap.

    Neither side is ever broadcast. Parquet compresses their rows to a byte or two each, so a table
    that looks small to the planner can take a hundred times its size in memory.
    """
    entered_df = placings_df.withColumnRenamed("award_type", "entered_type")
    matched_df = attach(entered_df, schedule.hint("merge"), AWARD_SLOT_KEYS)
    if rules.match_award_type:
        return matched_df.filter(F.col("award_type") == F.col("entered_type"))
    return matched_df


def aggregate_earned_credits(
    schedule: DataFrame, placings_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the total ``credit`` and the number of ``awards`` per placing and award type.

    The schedule is aggregated before the join, so its duplicate rows do not fan out the placings.
    """
    schedule_totals_df = (
        schedule.filter(F.col("award_type").isNotNull())
        .groupBy(*AWARD_SLOT_KEYS, "award_type")
        .agg(F.sum("credit").alias("credit"), F.count("*").alias("awards"))
    )
    return match_awards(schedule_totals_df, placings_df, rules)


def filter_bonus_type(awards_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the awards that give bonus seconds rather than points."""
    return awards_df.filter(F.col("award_type") == rules.bonus_type)


def rider_awards(data: RaceData) -> DataFrame:
    """Return one row per credit awarded to a registered rider."""
    matched_df = match_awards(data.schedule, data.placings, data.rules)
    rider_cols = ["first_name", "last_name", "team"]
    return attach_roster(matched_df, data.roster, rider_cols).select(
        *AWARD_SLOT_KEYS,
        "award_type",
        "entered_type",
        "credit",
        "unit",
        "bib",
        *rider_cols
    )


def points_totals(data: RaceData) -> DataFrame:
    """Sum each registered rider's credits per category and award type across all stages."""
    points_df = (
        aggregate_earned_credits(data.schedule, data.placings, data.rules)
        .groupBy(*COMPETITION_KEYS, "bib")
        .agg(F.sum("credit").alias("points"))
    )
    name_cols = ["first_name", "last_name"]
    return attach_roster(points_df, data.roster, name_cols).select(
        *COMPETITION_KEYS, "bib", *name_cols, "points"
    )


def rider_bonus(data: RaceData) -> DataFrame:
    """Sum each registered rider's bonus seconds per race."""
    return _sum_bonus_seconds(data, RIDER_KEYS)


def stage_bonus(data: RaceData) -> DataFrame:
    """Sum each registered rider's bonus seconds per stage, across categories."""
    return _sum_bonus_seconds(data, RESULT_KEYS)


def _sum_bonus_seconds(data: RaceData, keys: list[str]) -> DataFrame:
    """Sum bonus seconds by ``keys`` for registered riders.

    The aggregation, the roster join and any later join by rider all reuse one shuffle by rider.
    """
    grouped = bonus_credits(data).repartition(*RIDER_KEYS).groupBy(*keys)
    totals_df = grouped.agg(F.sum("credit").alias("bonus_s"))
    return attach_roster(totals_df, data.roster).select(*keys, "bonus_s")


def bonus_credits(data: RaceData) -> DataFrame:
    """Return the bonus ``credit`` in seconds per placing, including unregistered riders."""
    credits_df = aggregate_earned_credits(
        filter_bonus_type(data.schedule, data.rules), data.placings, data.rules
    )
    return credits_df.filter(F.col("bib").isNotNull()).select(*RESULT_KEYS, "credit")
