"""The three classifications of a stage race: individual, points and team.

Ties are broken by bib or team name, so positions are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.awards import points_totals
from velotally.operators.columns import format_durations, union_sources
from velotally.operators.joins import attach
from velotally.operators.ordered import add_row_numbers
from velotally.operators.teams import (
    attach_team,
    team_stage_times,
    aggregate_team_times,
    top_n_overall,
    top_n_per_stage,
)
from velotally.operators.times import (
    TIME_SORT_COLUMNS,
    compute_classification_times,
    apply_time_basis,
)
from velotally.race_data import RaceData
from velotally.schemas import (
    CLASSIFICATION_KEYS,
    COMPETITION_KEYS,
    STAGE_CATEGORY_KEYS,
    RACE_KEYS,
)
from velotally.sources.scratch import materialize


def individual_standings(data: RaceData, with_laps: bool = False) -> DataFrame:
    """Compute the general classification per race and category, by ascending total time less bonuses.

    If ``with_laps`` is set, ``charge_us`` holds the part of the total that is lost-lap penalties.
    """
    charge_columns = ["charge_us"] if with_laps else []
    rider_columns = ["bib", "last_name", "first_name", *charge_columns, "time_us"]
    times = compute_classification_times(data, with_laps).select(
        *CLASSIFICATION_KEYS, *rider_columns
    )
    ranked = add_row_numbers(times, CLASSIFICATION_KEYS, TIME_SORT_COLUMNS)
    return format_durations(ranked.select(*CLASSIFICATION_KEYS, "pos", *rider_columns))


def points_standings(data: RaceData) -> DataFrame:
    """Rank riders by descending points per race, category and award type, including time bonuses."""
    ranked = add_row_numbers(
        points_totals(data), COMPETITION_KEYS, [-F.col("points"), "bib"]
    )
    return ranked.select(
        *COMPETITION_KEYS, "pos", "bib", "first_name", "last_name", "points"
    )


def overall_team_times(
    data: RaceData, quotas: DataFrame, with_laps: bool = False
) -> DataFrame:
    """Sum the overall times of each team's best riders."""
    riders = attach_team(compute_classification_times(data, with_laps), data.roster)
    return aggregate_team_times(
        top_n_overall(riders, quotas), data.rules.full_teams_only
    )


def by_stage_team_times(
    data: RaceData, quotas: DataFrame, with_laps: bool = False
) -> DataFrame:
    """Sum each team's best times from every stage. The counted riders may differ between stages."""
    top_times = top_n_per_stage(team_stage_times(data, with_laps), quotas)
    return aggregate_team_times(top_times, data.rules.full_teams_only)


TEAM_METHODS = {"overall": overall_team_times, "by_stage": by_stage_team_times}


def rank_teams(totals: DataFrame) -> DataFrame:
    """Rank teams by ascending time within each race and category."""
    ranked = add_row_numbers(totals, CLASSIFICATION_KEYS, ["time_us", "team"])
    return format_durations(
        ranked.select(*CLASSIFICATION_KEYS, "pos", "team", "counted", "time_us")
    )


def team_standings(
    data: RaceData, quotas: DataFrame, method: str = "overall", with_laps: bool = False
) -> DataFrame:
    """Compute the team classification using one of ``TEAM_METHODS``."""
    if method not in TEAM_METHODS:
        raise ValueError(
            f"unknown team method {method!r}; choose from {sorted(TEAM_METHODS)}"
        )
    return rank_teams(TEAM_METHODS[method](data, quotas, with_laps))


def apply_race_settings(data: RaceData, races: DataFrame) -> RaceData:
    """Filter the results to ``races`` and apply lost-lap penalties where ``with_laps`` is set.

    Only those races need their stage bests. Their results are materialized eagerly, so the
    penalties are computed once for all rankings.
    """
    results = attach(
        data.results.dropna(subset=STAGE_CATEGORY_KEYS),
        races.select(*RACE_KEYS, "with_laps"),
        RACE_KEYS,
    )
    with_laps = F.col("with_laps").eqNullSafe(True)
    unadjusted_df = apply_time_basis(results.filter(~with_laps), False, data.rules)
    lap_adjusted_df = materialize(
        apply_time_basis(results.filter(with_laps), True, data.rules)
    )
    return data.with_results(union_sources(unadjusted_df, lap_adjusted_df))


def team_standings_by_race_settings(
    adjusted_data: RaceData,
    individual_df: DataFrame,
    races: DataFrame,
    quotas: DataFrame,
) -> DataFrame:
    """Rank each race's teams by its own ``team_method``. Races with an unknown method are skipped.

    ``adjusted_data`` comes from :func:`apply_race_settings` and ``individual_df`` is its general
    classification. Reusing them avoids recomputing lap penalties and overall times.
    """
    overall_races, by_stage_races = (
        races.filter(F.col("team_method") == method) for method in TEAM_METHODS
    )
    riders = attach_team(
        attach(individual_df, overall_races, RACE_KEYS, "left_semi"),
        adjusted_data.roster,
    )
    by_stage_data = adjusted_data.narrowed(
        lambda table: attach(table, by_stage_races, RACE_KEYS, "left_semi")
    )
    totals = union_sources(
        aggregate_team_times(
            top_n_overall(riders, quotas), adjusted_data.rules.full_teams_only
        ),
        by_stage_team_times(by_stage_data, quotas),
    )
    return rank_teams(totals)
