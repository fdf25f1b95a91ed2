"""Compute classifications under a federation's road rules instead of the simpler club rules.

The club rules rank every rider in the results, so a rider who abandons early can lead. The road
rules follow the public regulations for stage races:

* Each stage uses the result computed by ``official_results``. If the judges assigned no places,
  riders are ordered by time.
* Riders who miss a stage, do not finish it or exceed the time limit are eliminated, and their
  later results are ignored. Only registered riders are classified.
* Each award is credited once, and bonuses apply only to the general classification.
* Ties on time are broken by the sum of stage places, then by the place on the last stage.
* A team's time is the sum of its best times on each stage, and it needs a full quota on every
  stage. Ties are broken by stage wins, second places and so on, then by the team's best rider.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.analysis.official_results import CLASSIFIED, official_results
from velotally.operators import awards, ordered, teams, times
from velotally.operators.columns import format_durations, union_sources
from velotally.operators.joins import attach
from velotally.operators.roster import get_latest_registrations
from velotally.race_data import RaceData
from velotally.schemas import (
    CLASSIFICATION_KEYS,
    STAGE_CATEGORY_KEYS,
    RIDER_KEYS,
    AWARD_SLOT_KEYS,
    STAGE_KEYS,
    STAGE_RULES_SCHEMA,
    TEAM_KEYS,
)
from velotally.sources.scratch import materialize

ENTRANT_KEY = [*CLASSIFICATION_KEYS, "bib"]
# Placeholder team names entered by riders without a club.
NO_TEAM_LABELS = ("ohne Verein",)


def federation_standings(
    data: RaceData,
    race_stages: DataFrame,
    quotas: DataFrame,
    stage_rules: DataFrame | None = None,
    no_team_labels: Sequence[str] = NO_TEAM_LABELS,
) -> DataFrame:
    """Return the ``general`` and ``team`` classifications. ``pos`` is null if not classified.

    Stages missing from ``stage_rules`` default to road stages with no time limit.
    """
    if stage_rules is None:
        stage_rules = quotas.sparkSession.createDataFrame([], STAGE_RULES_SCHEMA)
    rides = materialize(official_rides(data, race_stages, stage_rules))
    general_standings = materialize(general_classification(rides, data))
    team_standings = team_classification(
        rides.filter(~F.col("team").isin(*no_team_labels)), general_standings, quotas
    )
    all_standings = union_sources(
        general_standings.withColumn("classification", F.lit("general")),
        team_standings.withColumn("classification", F.lit("team")),
    )
    return format_durations(all_standings).select(
        *CLASSIFICATION_KEYS,
        "classification",
        "pos",
        "bib",
        "team",
        "standing",
        "time_us",
        "time_text",
        "gap_us",
    )


def official_rides(
    data: RaceData, race_stages: DataFrame, stage_rules: DataFrame
) -> DataFrame:
    """Return the official time, any ``fault`` and the ``counts`` eligibility flag per rider and stage."""
    fault = (
        F.when(F.col("status") == "DNS", "did_not_start")
        .when(F.col("outcome") == "over_limit", "outside_time_limit")
        .when(F.col("outcome") != CLASSIFIED, F.col("outcome"))
    )
    results = official_results(data.results, stage_rules, place_by_time=True)
    rides = materialize(
        results.select(
            *STAGE_CATEGORY_KEYS, "bib", "pos", "time_us", fault.alias("fault")
        )
    )
    numbered_rides = attach(
        rides, _number_stages(rides, race_stages), STAGE_CATEGORY_KEYS
    )

    # Each rider has one row per stage, so window partitions are bounded by the number of stages.
    stage_window = Window.partitionBy(*ENTRANT_KEY).orderBy("stage_no")
    is_still_in_race = F.count_if(F.col("fault").isNull()).over(stage_window) == F.col(
        "stage_no"
    )
    # Use a regular join on the rider keys so the window can reuse its shuffle.
    registrations = get_latest_registrations(data.roster, ["team"]).withColumn(
        "registered", F.lit(True)
    )
    flagged_rides = numbered_rides.join(registrations, RIDER_KEYS, "left").fillna(
        {"registered": False}
    )
    return _assign_stage_places(
        flagged_rides.withColumn("counts", is_still_in_race & F.col("registered"))
    )


def _number_stages(rides: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Number the stages each category rode in date order, with undated stages last."""
    category_stages = (
        rides.select(*STAGE_CATEGORY_KEYS)
        .distinct()
        .join(race_stages, STAGE_KEYS, "left")
    )
    sort_keys = [F.col("stage_date").isNull(), "stage_date", "stage"]
    numbered_stages = ordered.add_materialized_row_numbers(
        category_stages, CLASSIFICATION_KEYS, sort_keys, "stage_no"
    )
    stage_counts = category_stages.groupBy(*CLASSIFICATION_KEYS).agg(
        F.count("*").alias("stages")
    )
    return attach(numbered_stages, stage_counts, CLASSIFICATION_KEYS).select(
        *STAGE_CATEGORY_KEYS, "stage_no", "stages"
    )


def _assign_stage_places(rides: DataFrame) -> DataFrame:
    """Add ``stage_place`` in the judges' finish order, ranking riders still in the race first."""
    return ordered.add_materialized_row_numbers(
        rides, STAGE_CATEGORY_KEYS, [~F.col("counts"), "pos", "bib"], "stage_place"
    )


def _rank_classified(entrants: DataFrame, sort_keys: ordered.Order) -> DataFrame:
    is_classified = F.col("standing") == CLASSIFIED
    measures = {
        "pos": ordered.row_number(),
        "leader": ordered.first(F.struct("time_us")),
    }
    ranked = ordered.add_running_measures(
        entrants, CLASSIFICATION_KEYS, [~is_classified, *sort_keys], measures
    )
    classified_only_cols = {
        "pos": F.col("pos"),
        "time_us": F.col("time_us"),
        "gap_us": F.col("time_us") - F.col("leader.time_us"),
    }
    return ranked.withColumns(
        {
            name: F.when(is_classified, value)
            for name, value in classified_only_cols.items()
        }
    )


def general_classification(rides: DataFrame, data: RaceData) -> DataFrame:
    """Rank the riders who finished every stage by official time minus bonuses."""
    distinct_schedule = data.schedule.select(
        *AWARD_SLOT_KEYS, "award_type", "credit"
    ).distinct()
    bonus_placings = data.placings.withColumn(
        "award_type", F.lit(data.rules.bonus_type)
    ).select(*AWARD_SLOT_KEYS, "award_type", "bib")
    stage_bonuses = awards.stage_bonus(
        replace(data, schedule=distinct_schedule, placings=bonus_placings.distinct())
    )
    # Collect bonuses into one map per rider so the join and the ride aggregation share a shuffle.
    rider_bonuses = stage_bonuses.groupBy(*RIDER_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("stage", "bonus_s"))).alias(
            "bonuses"
        )
    )

    # Report the earliest elimination reason: the first fault, unless an earlier stage was missed.
    first_excluded_ride = F.min(F.when(~F.col("counts"), F.struct("stage_no", "fault")))
    completed_count = F.count_if("counts")
    standing = (
        F.when(~F.bool_and("registered"), "unregistered")
        .when(completed_count == F.max("stages"), CLASSIFIED)
        .when(
            first_excluded_ride["stage_no"] == completed_count + 1,
            first_excluded_ride["fault"],
        )
        .otherwise("missed_stage")
    )
    rider_totals = (
        rides.join(rider_bonuses, RIDER_KEYS, "left")
        .withColumn("bonus_s", F.try_element_at("bonuses", "stage"))
        .groupBy(*ENTRANT_KEY, "team")
        .agg(
            standing.alias("standing"),
            F.sum(times.subtract_bonus("time_us")).alias("time_us"),
            F.sum("stage_place").alias("places"),
            F.max_by("stage_place", "stage_no").alias("last_place"),
        )
    )
    ranked = _rank_classified(rider_totals, ["time_us", "places", "last_place", "bib"])
    return ranked.select(*ENTRANT_KEY, "team", "standing", "pos", "time_us", "gap_us")


def team_classification(
    rides: DataFrame, general_standings: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Rank the teams that had a full quota of riders in the race on every stage."""
    stage_totals = (
        teams.top_n_per_stage(rides.filter("counts"), quotas, order=["stage_place"])
        .groupBy(*STAGE_CATEGORY_KEYS, "team", "stages")
        .agg(
            (F.count("*") == F.max("quota")).alias("is_full"),
            F.sum("time_us").alias("time_us"),
            F.sum("stage_place").alias("places"),
            F.min("stage_place").alias("best_place"),
        )
    )
    stage_sort_keys = [~F.col("is_full"), "time_us", "places", "best_place"]
    meets_all_quotas = F.count_if("is_full") == F.max("stages")
    standing = F.when(meets_all_quotas, CLASSIFIED).otherwise("too_few_riders")
    team_totals = (
        ordered.add_materialized_row_numbers(
            stage_totals, STAGE_CATEGORY_KEYS, stage_sort_keys, "day_place"
        )
        .groupBy(*TEAM_KEYS)
        .agg(
            standing.alias("standing"),
            F.sum("time_us").alias("time_us"),
            F.sort_array(F.collect_list("day_place")).alias("countback"),
        )
    )
    best_riders = general_standings.groupBy(*TEAM_KEYS).agg(
        F.min("pos").alias("best_rider")
    )
    ranked = _rank_classified(
        team_totals.join(best_riders, TEAM_KEYS),
        ["time_us", "countback", "best_rider", "team"],
    )
    return ranked.select(*TEAM_KEYS, "standing", "pos", "time_us", "gap_us")
