"""Race analyses: stage-by-stage standings, bunch finishes and alternative scoring rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.analysis.record_audits import finishes
from velotally.functions.durations import SECOND_US
from velotally.operators import awards, ordered, standings, times
from velotally.operators.columns import union_sources
from velotally.operators.joins import attach
from velotally.operators.roster import attach_roster
from velotally.operators.times import TIME_SORT_COLUMNS
from velotally.parallel import repartition_by_row_count
from velotally.race_data import RaceData
from velotally.schemas import (
    CLASSIFICATION_KEYS,
    COMPETITION_KEYS,
    STAGE_CATEGORY_KEYS,
    RACE_KEYS,
    RIDER_KEYS,
    STAGE_KEYS,
    TEAM_KEYS,
)
from velotally.sources.scratch import materialize

SAME_LAP_KEY = [*STAGE_CATEGORY_KEYS, "laps"]
# Maps each rule variant to the time column it ranks by.
RULE_VARIANTS = {
    "no_bonus": "gross_us",
    "with_laps": "adjusted_net_us",
    "with_laps_no_bonus": "adjusted_us",
}


def stage_calendar(race_stages: DataFrame) -> DataFrame:
    """Number each race's dated stages as ``stage_no`` and add the race's ``last_stage_no``."""
    dated_stages = race_stages.filter(F.col("stage_date").isNotNull()).select(
        *STAGE_KEYS, "stage_date"
    )
    stage_counts = dated_stages.groupBy(*RACE_KEYS).agg(
        F.count("*").cast("int").alias("last_stage_no")
    )
    numbered_stages = ordered.add_materialized_row_numbers(
        dated_stages, RACE_KEYS, ["stage_date", "stage"], "stage_no"
    )
    return attach(numbered_stages, stage_counts, RACE_KEYS).drop("stage_date")


def _running_totals(
    stage_totals: DataFrame, partition_keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums, forward-filled to every stage from each entrant's first onward.

    ``stage_totals`` has one row per entrant and stage, so window partitions are bounded by the
    number of stages in a race.
    """
    stage_window = Window.partitionBy(*partition_keys).orderBy("stage_no")
    end_stage_no = F.coalesce(
        F.lead("stage_no").over(stage_window) - 1, F.col("last_stage_no")
    )
    stage_ranges = stage_totals.select(
        *partition_keys,
        *(F.sum(name).over(stage_window).alias(name) for name in sum_cols),
        "stage_no",
        end_stage_no.alias("until"),
    )
    return stage_ranges.select(
        *partition_keys,
        *sum_cols,
        F.explode(F.sequence("stage_no", "until")).alias("stage_no"),
    )


def stage_classification(results: DataFrame) -> DataFrame:
    """Rank the finishers of each stage and category by laps and time. Ties share a position."""
    laps, time = F.col("laps"), F.col("time_us")
    best_rides = (
        finishes(results, "laps")
        .groupBy(*STAGE_CATEGORY_KEYS, "bib")
        .agg(
            F.max(laps).alias("laps"),
            F.min_by(time, F.struct(-laps, time)).alias("time_us"),
        )
    )
    ranked = ordered.add_ranks(
        best_rides,
        STAGE_CATEGORY_KEYS,
        [-laps, time],
        "bib",
        top_laps=ordered.first(laps),
        top_us=ordered.first(time),
    )
    laps_down = F.col("top_laps") - laps
    gap = F.when(laps_down == 0, time - F.col("top_us"))
    return ranked.select(
        *STAGE_CATEGORY_KEYS,
        "bib",
        "pos",
        laps,
        time,
        laps_down.alias("laps_down"),
        gap.alias("gap_us"),
    )


def assign_bunch_numbers(finishers: DataFrame, split_us: int = SECOND_US) -> DataFrame:
    """Add ``group_no`` to deduplicated finishes. A gap greater than ``split_us`` starts a new bunch.

    ``bunch_us`` is the time of the first rider in the bunch. ``gap_us`` is only set for that rider.
    """
    lag_measures = {"ahead_us": ordered.previous(F.col("time_us"))}
    gap = F.col("time_us") - F.col("ahead_us")
    is_bunch_start = gap.isNull() | (gap > split_us)
    bunch_measures = {
        "group_no": ordered.total(is_bunch_start.cast("int")),
        "bunch_us": ordered.running_max(F.when(is_bunch_start, F.col("time_us"))),
    }
    return (
        ordered.add_running_measures(
            finishers, SAME_LAP_KEY, TIME_SORT_COLUMNS, lag_measures, bunch_measures
        )
        .withColumns(
            {
                "group_no": F.col("group_no").cast("int"),
                "gap_us": F.when(is_bunch_start, gap),
            }
        )
        .drop(*lag_measures)
    )


def finish_groups(results: DataFrame) -> DataFrame:
    """Return one row per finishing bunch, with its size, first and last times, and gap."""
    finish_times = finishes(results, "laps").select(*SAME_LAP_KEY, *TIME_SORT_COLUMNS)
    finishers = repartition_by_row_count(
        finish_times, results.count(), finish_times.columns
    ).distinct()
    return (
        assign_bunch_numbers(finishers)
        .groupBy(*SAME_LAP_KEY, "group_no")
        .agg(
            F.count_distinct("bib").alias("riders"),
            F.min("time_us").alias("first_us"),
            F.max("time_us").alias("last_us"),
            F.max("gap_us").alias("gap_us"),
        )
    )


def standings_after_each_stage(data: RaceData, race_stages: DataFrame) -> DataFrame:
    """Return the general classification after each dated stage, with gaps and places gained."""
    calendar = materialize(stage_calendar(race_stages))
    results = times.penalize_missing_time(data.results, data.rules)
    ride_times = results.select(
        *STAGE_KEYS, "bib", "time_us", F.lit(1).alias("results")
    )
    bonus_deductions = awards.stage_bonus(data).select(
        *STAGE_KEYS,
        "bib",
        (-F.col("bonus_s") * SECOND_US).alias("time_us"),
        F.lit(0).alias("results"),
    )
    stage_totals = (
        union_sources(ride_times, bonus_deductions)
        .groupBy(*STAGE_KEYS, "bib")
        .agg(F.sum("time_us").alias("time_us"), F.sum("results").alias("results"))
        .transform(attach, calendar, STAGE_KEYS)
    )
    categories = results.groupBy(*RIDER_KEYS).agg(
        F.min(F.struct("stage", "category"))["category"].alias("category")
    )
    cumulative_times = _running_totals(
        stage_totals, RIDER_KEYS, ["time_us", "results"]
    ).filter(F.col("results") > 0)
    ranked = ordered.add_running_measures(
        cumulative_times.join(categories, RIDER_KEYS),
        [*CLASSIFICATION_KEYS, "stage_no"],
        TIME_SORT_COLUMNS,
        {"pos": ordered.row_number(), "leader_us": ordered.first(F.col("time_us"))},
    )
    previous_pos = F.lag("pos").over(
        Window.partitionBy(*RIDER_KEYS).orderBy("stage_no")
    )
    return attach(ranked, calendar, [*RACE_KEYS, "stage_no"]).select(
        *RACE_KEYS,
        "stage_no",
        "stage",
        "category",
        "bib",
        "pos",
        "time_us",
        (F.col("time_us") - F.col("leader_us")).alias("gap_us"),
        (previous_pos - F.col("pos")).alias("places_gained"),
    )


def points_leaders_by_stage(data: RaceData, race_stages: DataFrame) -> DataFrame:
    """Return the leader and lead margin of each points competition after each dated stage."""
    calendar = materialize(stage_calendar(race_stages))
    entrant_keys = [*COMPETITION_KEYS, "bib"]
    competition_stage_keys = [*COMPETITION_KEYS, "stage_no"]
    stage_points = (
        awards.aggregate_earned_credits(data.schedule, data.placings, data.rules)
        .transform(attach, calendar, STAGE_KEYS)
        .groupBy(*entrant_keys, "stage_no", "last_stage_no")
        .agg(F.sum("credit").alias("points"))
    )
    cumulative_points = _running_totals(
        attach_roster(stage_points, data.roster), entrant_keys, ["points"]
    )
    top_two = ordered.top_n_per_group(
        cumulative_points, competition_stage_keys, [-F.col("points"), "bib"], 2
    )
    runner_up_points = F.max(F.when(F.col("pos") == 2, F.col("points")))
    leaders = top_two.groupBy(*competition_stage_keys).agg(
        F.min_by("bib", "pos").alias("bib"),
        F.max("points").alias("points"),
        (F.max("points") - runner_up_points).alias("margin"),
    )
    previous_leader = F.lag("bib").over(
        Window.partitionBy(*COMPETITION_KEYS).orderBy("stage_no")
    )
    return leaders.join(calendar, [*RACE_KEYS, "stage_no"]).select(
        *competition_stage_keys,
        "stage",
        "bib",
        "points",
        "margin",
        (~previous_leader.eqNullSafe(F.col("bib"))).alias("new_leader"),
    )


def finishers_standings(data: RaceData) -> DataFrame:
    """Rank riders who completed every stage, and report why the others are not classified."""
    riders = times.compute_classification_times(
        data.with_results(
            data.results.withColumn("untimed", F.col("time_us").isNull())
        ),
        abandoned=F.count("status") > 0,
        stages=F.count_distinct("stage"),
        untimed=F.bool_or("untimed"),
    )
    stage_counts = data.results.groupBy(*RACE_KEYS).agg(
        F.count_distinct("stage").alias("race_length")
    )
    standing = (
        F.when(F.col("abandoned"), "abandoned")
        .when(F.col("stages") < F.col("race_length"), "missed_stage")
        .when(F.col("untimed"), "no_time")
        .otherwise("classified")
    )
    rider_standings = attach(riders, stage_counts, RACE_KEYS).select(
        *CLASSIFICATION_KEYS, *TIME_SORT_COLUMNS, standing.alias("standing")
    )
    is_classified = F.col("standing") == "classified"
    rank_measures = {
        "open_pos": ordered.row_number(),
        "pos": ordered.total(is_classified.cast("int")),
    }
    return ordered.add_running_measures(
        rider_standings, CLASSIFICATION_KEYS, TIME_SORT_COLUMNS, rank_measures
    ).select(
        *CLASSIFICATION_KEYS,
        "bib",
        "standing",
        F.when(is_classified, F.col("pos").cast("int")).alias("pos"),
        "open_pos",
        "time_us",
    )


def team_method_comparison(data: RaceData, quotas: DataFrame) -> DataFrame:
    """Return each team's overall rank, by-stage rank, and rank among teams with a full quota."""
    sort_keys = ["time_us", "team"]
    rank_measures = {
        "pos": ordered.row_number(),
        "full_pos": ordered.total(F.col("is_full").cast("int")),
    }
    overall = ordered.add_running_measures(
        standings.overall_team_times(data, quotas),
        CLASSIFICATION_KEYS,
        sort_keys,
        rank_measures,
    ).alias("overall")
    by_stage = standings.team_standings(data, quotas, "by_stage").alias("by_stage")
    return overall.join(by_stage, TEAM_KEYS, "full").select(
        *TEAM_KEYS,
        F.col("overall.pos").alias("overall_pos"),
        F.col("overall.time_us").alias("overall_us"),
        F.col("by_stage.pos").alias("by_stage_pos"),
        F.col("by_stage.time_us").alias("by_stage_us"),
        F.when(F.col("is_full"), F.col("full_pos").cast("int")).alias("full_pos"),
    )


def scoring_rule_impact(data: RaceData) -> DataFrame:
    """Summarize rank changes and winners when bonuses are excluded or missed laps are penalized."""
    time_col_by_variant = {"usual": "net_us", **RULE_VARIANTS}
    entrant_keys = [*CLASSIFICATION_KEYS, "bib"]
    variant_times = times.overall_times(data).unpivot(
        entrant_keys,
        [
            F.col(time_col).alias(variant)
            for variant, time_col in time_col_by_variant.items()
        ],
        "variant",
        "time_us",
    )
    ranked = ordered.add_materialized_row_numbers(
        variant_times, [*CLASSIFICATION_KEYS, "variant"], TIME_SORT_COLUMNS
    )
    baseline_pos = F.max(F.when(F.col("variant") == "usual", F.col("pos"))).over(
        Window.partitionBy(*RIDER_KEYS)
    )
    pos_change = F.abs(F.col("pos") - F.col("usual_pos"))
    return (
        ranked.withColumn("usual_pos", baseline_pos)
        .filter(F.col("variant") != "usual")
        .groupBy(*CLASSIFICATION_KEYS, "variant")
        .agg(
            F.count("*").alias("riders"),
            F.count_if(pos_change > 0).alias("moved"),
            F.max(pos_change).alias("largest_move"),
            F.min_by("bib", "usual_pos").alias("usual_winner"),
            F.min_by("bib", "pos").alias("winner"),
        )
    )


def points_standings_by_entered_type(data: RaceData) -> DataFrame:
    """Compare default points standings with those where a placing earns only its entered type."""
    matching_type_credit = F.when(
        F.col("award_type") == F.col("entered_type"), F.col("credit")
    )
    points = (
        awards.aggregate_earned_credits(data.schedule, data.placings)
        .groupBy(*COMPETITION_KEYS, "bib")
        .agg(
            F.sum("credit").alias("points"),
            F.sum(matching_type_credit.otherwise(0)).alias("strict_points"),
        )
    )
    ranked = attach_roster(points, data.roster)
    for score_col, pos_col in (("points", "pos"), ("strict_points", "strict_pos")):
        ranked = ordered.add_materialized_row_numbers(
            ranked, COMPETITION_KEYS, [-F.col(score_col), "bib"], pos_col
        )
    return ranked.select(
        *COMPETITION_KEYS, "bib", "points", "pos", "strict_points", "strict_pos"
    )
