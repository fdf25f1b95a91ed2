"""Team time aggregation: sum the times of each team's top riders, overall or per stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.awards import bonus_credits
from velotally.operators.ordered import Order, top_n_per_group, add_row_numbers
from velotally.operators.roster import get_latest_registrations
from velotally.operators.times import (
    TIME_SORT_COLUMNS,
    subtract_bonus,
    overall_times,
    apply_time_basis,
)
from velotally.race_data import RaceData
from velotally.schemas import RESULT_KEYS, RIDER_KEYS, TEAM_KEYS


def attach_team(overall_df: DataFrame, roster: DataFrame) -> DataFrame:
    """Join the team onto a DataFrame with one row per rider, dropping unregistered riders."""
    return overall_df.join(get_latest_registrations(roster, ["team"]), RIDER_KEYS)


def attach_quota(
    times_df: DataFrame, quotas: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the quota (scoring riders per team). Categories without one have no team ranking."""
    return times_df.join(quotas.select("category", "quota"), "category", how)


def top_n_overall(times_df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each team's fastest riders by overall ``time_us``, up to the quota."""
    return _filter_within_quota(times_df, quotas, TEAM_KEYS, TIME_SORT_COLUMNS)


def top_n_per_stage(
    times_df: DataFrame, quotas: DataFrame, order: Order = TIME_SORT_COLUMNS
) -> DataFrame:
    """Return each team's top results per stage, up to the quota (by ``time_us`` by default)."""
    return _filter_within_quota(times_df, quotas, [*TEAM_KEYS, "stage"], order)


def _filter_within_quota(
    times_df: DataFrame, quotas: DataFrame, group_keys: Sequence[str], order: Order
) -> DataFrame:
    # A constant limit lets Spark prune the slower riders of a large team before the shuffle.
    max_quota_row = quotas.orderBy(F.desc("quota")).first()
    members_df = times_df.filter(F.col("team").isNotNull())
    top_df = top_n_per_group(
        members_df,
        group_keys,
        order,
        max_quota_row.quota if max_quota_row else 0,
        "team_pos",
    )
    return attach_quota(top_df, quotas).filter(F.col("team_pos") <= F.col("quota"))


def aggregate_team_times(
    counted_df: DataFrame,
    full_teams_only: bool = False,
    group_keys: Sequence[str] = tuple(TEAM_KEYS),
) -> DataFrame:
    """Return the count and sum of the times in ``counted_df`` for each team.

    A team is full if it met its quota wherever it had at least one rider: once for overall
    times, or on every stage it rode for per-stage times.
    """
    totals_df = counted_df.groupBy(*group_keys).agg(
        F.count("*").alias("counted"),
        F.sum("time_us").alias("time_us"),
        F.sum(F.when(F.col("team_pos") == 1, F.col("quota"))).alias("places"),
    )
    totals_df = totals_df.withColumn(
        "is_full", F.col("counted") == F.col("places")
    ).drop("places")
    return totals_df.filter(F.col("is_full")) if full_teams_only else totals_df


def team_stage_times(data: RaceData, with_laps: bool = False) -> DataFrame:
    """Return registered riders' results with their team and the net stage time as ``time_us``.

    The team and stage bonuses are combined per rider first, so the results are joined only once.
    """
    bonuses_df = (
        bonus_credits(data)
        .repartition(*RIDER_KEYS)
        .groupBy(*RESULT_KEYS)
        .agg(F.sum("credit").alias("bonus_s"))
        .groupBy(*RIDER_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("stage", "bonus_s"))).alias(
                "bonuses"
            )
        )
    )
    riders_df = get_latest_registrations(data.roster, ["team"]).join(
        bonuses_df, RIDER_KEYS, "left"
    )
    return (
        apply_time_basis(data.results, with_laps, data.rules)
        .join(riders_df, RIDER_KEYS)
        .withColumn("bonus_s", F.try_element_at("bonuses", "stage"))
        .select(*TEAM_KEYS, "stage", "bib", subtract_bonus("time_us").alias("time_us"))
    )


def overall_times_with_team(data: RaceData, quotas: DataFrame) -> DataFrame:
    """Return each registered rider's net times, rank within the team and within-quota flag."""
    riders_df = attach_team(overall_times(data), data.roster).select(
        *RIDER_KEYS, "category", "team", "net_us", "adjusted_net_us"
    )
    ranked_df = add_row_numbers(riders_df, TEAM_KEYS, ["net_us", "bib"], "team_pos")
    team_pos = F.when(F.col("team").isNotNull(), F.col("team_pos"))
    return attach_quota(ranked_df, quotas, "left").select(
        *riders_df.columns,
        team_pos.alias("team_pos"),
        F.coalesce(team_pos <= F.col("quota"), F.lit(False)).alias("counts"),
    )
