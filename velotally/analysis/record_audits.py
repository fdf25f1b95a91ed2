"""Data quality checks on the stored tables, for jury review before standings are published."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.durations import SECOND_US
from velotally.operators import ordered
from velotally.operators.columns import union_sources
from velotally.operators.joins import attach
from velotally.operators.roster import flag_registered, get_latest_registrations
from velotally.schemas import (
    STAGE_CATEGORY_KEYS,
    RACE_KEYS,
    RESULT_KEYS,
    RIDER_KEYS,
    AWARD_SLOT_KEYS,
    STAGE_KEYS,
)
from velotally.sources.scratch import materialize


def finishes(results: DataFrame, *required_cols: str) -> DataFrame:
    """Return results with no status and non-null ``time_us`` and ``required_cols``."""
    return results.filter(F.col("status").isNull()).dropna(
        subset=["time_us", *required_cols]
    )


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Find duplicate bibs and transponders within a race, and report the entry used for scoring."""
    identifiers = roster.unpivot(
        [*RACE_KEYS, "entry_id", "first_name", "last_name"],
        ["bib", "transponder"],
        "field",
        "number",
    )
    return (
        identifiers.filter(F.col("number").isNotNull())
        .groupBy(*RACE_KEYS, "field", "number")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(F.struct("first_name", "last_name")).alias("names"),
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("kept_entry_id"),
        )
        .filter(F.col("entries") > 1)
    )


def reconcile_results_with_roster(results: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per rider and ``problem``, with the number of affected result rows."""
    compared_cols = ["category", "first_name", "last_name"]

    def differs_from_roster(*col_names: str) -> Column:
        roster_values = F.struct(
            *(F.col("entry")[name].alias(name) for name in col_names)
        )
        return F.col("entry").isNotNull() & (F.struct(*col_names) != roster_values)

    registrations = get_latest_registrations(roster, compared_cols).select(
        *RIDER_KEYS, F.struct(*compared_cols).alias("entry")
    )
    row_count = F.col("rows")
    result_counts = results.groupBy(*RESULT_KEYS, *compared_cols).agg(
        F.count("*").alias("rows")
    )
    per_stage_counts = (
        attach(result_counts, registrations, RIDER_KEYS, "left")
        .groupBy(*RESULT_KEYS)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(F.when(F.col("entry").isNull(), row_count)).alias("unregistered"),
            F.sum(F.when(differs_from_roster("category"), row_count)).alias(
                "category_differs"
            ),
            F.sum(
                F.when(differs_from_roster("first_name", "last_name"), row_count)
            ).alias("name_differs"),
            F.min("category").alias("least"),
            F.max("category").alias("greatest"),
        )
    )
    problem_counts = {
        **{
            name: F.sum(name)
            for name in ("unregistered", "category_differs", "name_differs")
        },
        "repeated_stage": F.sum(F.when(row_count > 1, row_count)),
        "several_categories": F.when(
            F.min("least") != F.max("greatest"), F.sum(row_count)
        ),
    }
    result_problems = (
        per_stage_counts.groupBy(*RIDER_KEYS)
        .agg(*(count.alias(name) for name, count in problem_counts.items()))
        .unpivot(RIDER_KEYS, list(problem_counts), "problem", "result_rows")
        .filter(F.col("result_rows") > 0)
    )
    unmatched_riders = get_latest_registrations(roster, []).join(
        results.select(*RIDER_KEYS).distinct(), RIDER_KEYS, "left_anti"
    )
    missing_results = attach(
        unmatched_riders, results.select(*RACE_KEYS).distinct(), RACE_KEYS, "left_semi"
    ).select(
        *RIDER_KEYS,
        F.lit("no_results").alias("problem"),
        F.lit(0).cast("long").alias("result_rows")
    )
    return union_sources(result_problems, missing_results)


def award_coverage(schedule: DataFrame, placings: DataFrame) -> DataFrame:
    """Find award slots that are unfilled, missing from the schedule or assigned to multiple bibs."""
    slots = union_sources(
        schedule.select(*AWARD_SLOT_KEYS, "credit"),
        placings.select(*AWARD_SLOT_KEYS, "bib"),
    )
    scheduled_count = F.col("scheduled")
    entered_count = F.col("entered")
    problem = (
        F.when((scheduled_count > 0) & (entered_count == 0), "unfilled")
        .when((scheduled_count == 0) & (entered_count > 0), "unscheduled")
        .when(F.col("bibs") > 1, "contested")
    )
    return (
        slots.dropna(subset=AWARD_SLOT_KEYS)
        .groupBy(*AWARD_SLOT_KEYS)
        .agg(
            F.count("credit").alias("scheduled"),
            F.coalesce(F.sum("credit"), F.lit(0)).alias("credit"),
            F.count("bib").alias("entered"),
            F.count_distinct("bib").alias("bibs"),
        )
        .select(
            *AWARD_SLOT_KEYS,
            problem.alias("problem"),
            "scheduled",
            "credit",
            "entered",
            "bibs"
        )
        .filter(F.col("problem").isNotNull())
    )


def ineligible_placings(
    placings: DataFrame, results: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find placings whose rider was ineligible on that lap, checking only stages with results."""
    status = F.col("status")
    is_dnf_with_laps = status.eqNullSafe("DNF") & F.col("laps").isNotNull()
    rides = results.groupBy(*RESULT_KEYS).agg(
        F.collect_set("category").alias("categories"),
        F.bool_and(status.eqNullSafe("DNS")).alias("never_started"),
        F.when(F.bool_and(is_dnf_with_laps), F.max("laps")).alias("out_after"),
    )
    placings_to_check = attach(
        placings.distinct(),
        results.select(*STAGE_KEYS).distinct(),
        STAGE_KEYS,
        "left_semi",
    )
    problem = (
        F.when(F.col("bib").isNull(), "no_bib")
        .when(~F.col("registered"), "unregistered")
        .when(F.col("categories").isNull(), "no_result")
        .when(~F.array_contains("categories", F.col("category")), "other_category")
        .when(F.col("never_started"), "did_not_start")
        .when(F.col("out_after") < F.col("lap"), "out_before_lap")
    )
    return (
        attach(flag_registered(placings_to_check, roster), rides, RESULT_KEYS, "left")
        .select(*placings.columns, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def place_time_conflicts(results: DataFrame) -> DataFrame:
    """Find finishers placed directly behind a slower rider with the same lap count."""
    same_lap_keys = [*STAGE_CATEGORY_KEYS, "laps"]
    output_cols = [*STAGE_CATEGORY_KEYS, "bib", "place", "laps", "time_us"]
    finishers = finishes(results, "place", "laps").select(*output_cols)
    slowest_per_place = finishers.groupBy(*same_lap_keys, "place").agg(
        F.max("time_us").alias("slowest")
    )
    place_and_time = F.struct(
        F.col("place").alias("ahead_place"), F.col("slowest").alias("ahead_time_us")
    )
    previous_places = ordered.add_running_measures(
        slowest_per_place,
        same_lap_keys,
        ["place"],
        {"ahead": ordered.previous(place_and_time)},
    )
    return (
        attach(
            finishers.distinct(),
            previous_places.drop("slowest"),
            [*same_lap_keys, "place"],
        )
        .filter(F.col("time_us") < F.col("ahead.ahead_time_us"))
        .select(*output_cols, "ahead.*")
    )


def timing_outliers(
    results: DataFrame,
    mad_threshold: int = 10,
    margin_s: int = 600,
    min_group_size: int = 5,
) -> DataFrame:
    """Find outlier times per stage and category using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs and more than ``margin_s`` seconds from the
    median. The MAD is used because the outliers themselves cannot inflate it.
    """
    finish_times = finishes(results).select(*STAGE_CATEGORY_KEYS, "bib", "time_us")
    group_sizes = (
        finish_times.groupBy(*STAGE_CATEGORY_KEYS)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_group_size)
    )
    time_counts = finish_times.groupBy(*STAGE_CATEGORY_KEYS, "time_us").agg(
        F.count("*").alias("times")
    )
    time_counts = materialize(attach(time_counts, group_sizes, STAGE_CATEGORY_KEYS))

    abs_deviation = F.abs(F.col("time_us") - F.col("median_us"))
    medians = _exact_median(time_counts, "time_us", "median_us")
    deviations = attach(time_counts, medians, STAGE_CATEGORY_KEYS).withColumn(
        "distance", abs_deviation
    )
    group_stats = _exact_median(deviations, "distance", "mad_us", keep=["median_us"])
    is_outlier = (abs_deviation > mad_threshold * F.col("mad_us")) & (
        abs_deviation > margin_s * SECOND_US
    )
    side = F.when(F.col("time_us") < F.col("median_us"), "fast").otherwise("slow")
    return (
        attach(finish_times, group_stats, STAGE_CATEGORY_KEYS)
        .filter(is_outlier)
        .withColumn("side", side)
    )


def _exact_median(
    time_counts: DataFrame, value_col: str, output_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median per stage and category by position, so no task holds a whole group."""
    count_measures = {"through": ordered.total(F.col("times"))}
    cumulative_counts = ordered.add_running_measures(
        time_counts, STAGE_CATEGORY_KEYS, [value_col, "time_us"], count_measures
    )
    doubled_count = 2 * F.col("through")
    group_size = F.col("size")
    lower, upper = (
        F.min(F.when(condition, F.col(value_col)))
        for condition in (doubled_count >= group_size, doubled_count > group_size)
    )
    return cumulative_counts.groupBy(*STAGE_CATEGORY_KEYS, *keep).agg(
        ((lower + upper) / 2).alias(output_col)
    )
