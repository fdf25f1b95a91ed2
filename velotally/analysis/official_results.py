"""Compute official stage results under a federation's road rules.

* The judges' finish order takes precedence. A finisher has a place and no status.
* A time more than 30 minutes from the median of its stage and category is treated as a timing
  error and ignored.
* Missed laps are added to a rider's time at the best plausible pace.
* Times never decrease in finish order. A missing or implausible time is filled from the rider
  ahead, falling back to the first rider behind with a plausible time.
* Except in time trials, consecutive riders at most one second apart form a bunch and all get the
  time of its first rider, rounded down to whole seconds.
* Riders whose gap to the winner exceeds the stage's time limit are marked ``over_limit``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.arithmetic import floor_div
from velotally.functions.durations import MINUTE_US, SECOND_US
from velotally.operators import ordered
from velotally.operators.columns import union_sources
from velotally.operators.joins import attach, materialize_lookup
from velotally.operators.times import add_lap_adjusted_time
from velotally.schemas import STAGE_CATEGORY_KEYS, RACE_KEYS, STAGE_KEYS
from velotally.sources.scratch import materialize
from velotally.sources.store import Store

CLASSIFIED = "classified"
MAX_MEDIAN_DEVIATION_US = 30 * MINUTE_US
BUNCH_GAP_US = SECOND_US
_FINISH_ORDER = ["place", "bib"]


def official_results(
    results: DataFrame, stage_rules: DataFrame, place_by_time: bool = False
) -> DataFrame:
    """Return ``outcome``, ``pos`` and the official ``time_us`` per rider, stage and category.

    ``recorded_us`` is the raw time, and ``repair`` is the reason it was corrected: ``missing``,
    ``unsound`` or ``out_of_order``. With ``place_by_time``, any stage and category without judged
    places is ranked by laps and time instead, with implausible times last.
    """
    rides = materialize(_deduplicate_rides(results))
    if place_by_time:
        rides = _fill_places_by_time(rides)
    is_finisher = F.col("place").isNotNull() & F.col("status").isNull()
    finishers = _with_official_times(
        attach(
            _repair_times(rides.filter(is_finisher)), stage_rules, STAGE_KEYS, "left"
        )
    )
    scaled_limit = F.col("winner_us").cast("decimal(25)") * (
        F.col("time_limit_pct").cast("long") + 100
    )
    outcome = (
        F.when(F.col("status").isNotNull(), "abandoned")
        .when(F.col("place").isNull(), "unplaced")
        .when(F.col("time_us").isNull(), "no_time")
        .when(F.col("time_us").cast("decimal(25)") * 100 > scaled_limit, "over_limit")
        .otherwise(CLASSIFIED)
    )
    return union_sources(finishers, rides.filter(~is_finisher)).select(
        *STAGE_CATEGORY_KEYS,
        "bib",
        outcome.alias("outcome"),
        "pos",
        "time_us",
        "status",
        "recorded_us",
        "repair",
    )


def store_official_results(
    results: DataFrame, stage_rules: DataFrame, store: Store
) -> None:
    """Overwrite the input races' rows in the ``official_results`` and ``repaired_times`` tables."""
    races = results.select(*RACE_KEYS)
    with store.commit() as commit:
        stored_results = commit.replace(
            "official_results", official_results(results, stage_rules), races
        )
        commit.replace("repaired_times", stored_results.dropna(subset="repair"), races)


def _deduplicate_rides(results: DataFrame) -> DataFrame:
    """Keep the best result per rider, stage and category, sorting nulls last."""
    sort_keys = (
        sort_key
        for name in ("place", "time_us", "laps", "status")
        for sort_key in (F.col(name).isNull(), F.col(name))
    )
    best_rides = results.groupBy(*STAGE_CATEGORY_KEYS, "bib").agg(
        F.min(F.struct(*sort_keys)).alias("ride")
    )
    recorded_time = F.col("ride.time_us").alias("recorded_us")
    return best_rides.select(
        *STAGE_CATEGORY_KEYS,
        "bib",
        "ride.place",
        "ride.laps",
        "ride.status",
        recorded_time,
    )


def _fill_places_by_time(rides: DataFrame) -> DataFrame:
    place_counts = rides.groupBy(*STAGE_CATEGORY_KEYS).agg(
        F.count("place").alias("placed")
    )
    unplaced_groups = materialize_lookup(
        place_counts.filter(F.col("placed") == 0).select(*STAGE_CATEGORY_KEYS)
    )
    timed_rides = rides.filter(
        F.col("status").isNull() & F.col("recorded_us").isNotNull()
    )
    unplaced_rides = _flag_plausible_times(
        attach(timed_rides, unplaced_groups, STAGE_CATEGORY_KEYS, "left_semi")
    )
    sort_keys = [
        ~F.col("sound"),
        F.col("laps").isNull(),
        -F.col("laps"),
        "recorded_us",
        "bib",
    ]
    derived_places = ordered.add_materialized_row_numbers(
        unplaced_rides, STAGE_CATEGORY_KEYS, sort_keys
    ).select(*STAGE_CATEGORY_KEYS, "bib", "pos")
    joined = rides.join(
        materialize_lookup(derived_places), [*STAGE_CATEGORY_KEYS, "bib"], "left"
    )
    return joined.withColumn("place", F.coalesce("place", "pos")).drop("pos")


def _is_plausible_time() -> Column:
    return (
        F.abs(F.col("recorded_us") - F.col("median_us")) <= MAX_MEDIAN_DEVIATION_US
    ).eqNullSafe(True)


def _flag_plausible_times(
    finishers: DataFrame, *extra_passes: Mapping[str, ordered.WindowMeasure]
) -> DataFrame:
    """Add the ``sound`` plausibility flag, computing ``extra_passes`` in the same shuffle.

    The lower median of each stage and category is selected by row position, so no single task
    has to hold all rows of a large group.
    """
    time = F.col("recorded_us")
    has_time = time.isNotNull().cast("int")
    median_time = F.when(F.col("by_time") == F.ceil(F.col("timed") / 2), time)
    return ordered.add_running_measures(
        finishers,
        STAGE_CATEGORY_KEYS,
        ["recorded_us", "bib"],
        {"by_time": ordered.total(has_time), "timed": ordered.overall(F.sum, has_time)},
        {"median_us": ordered.overall(F.max, median_time)},
        *extra_passes,
    ).withColumn("sound", _is_plausible_time())


def _repair_times(finishers: DataFrame) -> DataFrame:
    """Add the ``sound`` flag and ``adjusted_us``, the time adjusted for missed laps.

    Missing or implausible times are imputed with the time and laps of the highest-placed rider
    with a plausible time. From that rider on, the running maximum in finish order is at least
    that value, so the imputed time only takes effect for riders placed further ahead.
    """
    plausible_ride = F.when(
        _is_plausible_time(), F.struct(*_FINISH_ORDER, "recorded_us", "laps")
    )
    group_measures = {
        "first_sound": ordered.overall(F.min, plausible_ride),
        "best_time_us": ordered.overall(F.min, plausible_ride["recorded_us"]),
        "best_laps": ordered.overall(F.max, plausible_ride["laps"]),
    }
    ride = F.coalesce(plausible_ride, "first_sound")
    imputed = _flag_plausible_times(
        finishers.dropna(subset=STAGE_CATEGORY_KEYS), group_measures
    ).withColumns({"time_us": ride["recorded_us"], "laps": ride["laps"]})
    return add_lap_adjusted_time(imputed).select(
        *finishers.columns, "sound", "adjusted_us"
    )


def _with_official_times(finishers: DataFrame) -> DataFrame:
    running_max_time = F.col("taken_us")
    is_bunch_start = ~(running_max_time - F.col("ahead_us") <= BUNCH_GAP_US).eqNullSafe(
        True
    )
    ranked = ordered.add_running_measures(
        finishers,
        STAGE_CATEGORY_KEYS,
        _FINISH_ORDER,
        {
            "pos": ordered.row_number(),
            "taken_us": ordered.running_max(F.col("adjusted_us")),
        },
        {
            "ahead_us": ordered.previous(running_max_time),
            "first_us": ordered.first(running_max_time),
        },
        {"bunch_us": ordered.running_max(F.when(is_bunch_start, running_max_time))},
    )

    def select_official_time(individual_col: str, bunch_col: str) -> Column:
        floored_time = floor_div(F.col(bunch_col), SECOND_US) * SECOND_US
        return F.when(
            F.col("stage_type") == "time_trial", F.col(individual_col)
        ).otherwise(floored_time)

    repair_reason = (
        F.when(F.col("recorded_us").isNull(), "missing")
        .when(~F.col("sound"), "unsound")
        .when(F.col("adjusted_us") < running_max_time, "out_of_order")
    )
    return ranked.withColumns(
        {
            "time_us": select_official_time("taken_us", "bunch_us"),
            "winner_us": select_official_time("first_us", "first_us"),
            "repair": repair_reason,
        }
    )
