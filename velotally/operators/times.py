"""Compute net times from recorded stage times by applying penalties, lap charges and bonuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.arithmetic import scale_half_up
from velotally.functions.durations import SECOND_US
from velotally.operators.awards import rider_bonus, stage_bonus
from velotally.operators.joins import attach_aggregates
from velotally.race_data import RaceData
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import STAGE_CATEGORY_KEYS, RESULT_KEYS, RIDER_KEYS

TIME_SORT_COLUMNS = ("time_us", "bib")


def penalize_missing_time(
    results: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fill null times with the penalty time, regardless of the result's status."""
    penalty_us = F.lit(rules.missing_time_s * SECOND_US)
    return results.withColumn("time_us", F.coalesce("time_us", penalty_us))


def stage_best(results: DataFrame) -> DataFrame:
    """Return the min time and max laps per stage and category, possibly from different riders."""
    return results.groupBy(*STAGE_CATEGORY_KEYS).agg(
        *(agg.alias(name) for name, agg in _stage_best_aggregates().items())
    )


def attach_stage_best(results: DataFrame) -> DataFrame:
    """Add the best time and lap count for the stage and category to each result.

    Only skewed groups, large enough to cause a straggler task, are split by bib.
    """
    return attach_aggregates(
        results, STAGE_CATEGORY_KEYS, ["bib"], **_stage_best_aggregates()
    )


def _stage_best_aggregates() -> dict[str, Column]:
    return {"best_time_us": F.min("time_us"), "best_laps": F.max("laps")}


def add_lap_adjusted_time(results_with_best: DataFrame) -> DataFrame:
    """Add ``adjusted_us``: the time plus one lap at the best pace for each missed lap."""
    best_laps = F.col("best_laps").cast("long")
    missed_laps = best_laps - F.col("laps")
    charge_us = scale_half_up(F.col("best_time_us"), missed_laps, best_laps)
    applied_charge_us = F.when(
        (best_laps > 0) & (missed_laps > 0), charge_us
    ).otherwise(0)
    return results_with_best.withColumn(
        "adjusted_us", F.col("time_us") + applied_charge_us
    )


def lap_adjusted_results(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the results with missing times penalized and the lap-adjusted time added."""
    return add_lap_adjusted_time(
        attach_stage_best(penalize_missing_time(results, rules))
    )


def apply_time_basis(
    results: DataFrame, with_laps: bool | Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Set ``time_us`` to the time used for scoring and ``charge_us`` to the lap charge it includes.

    ``with_laps`` may be a column, so per-race settings can be applied in a single pass.
    Passing the Python value ``False`` skips the stage-best aggregation entirely.
    """
    if with_laps is False:
        return penalize_missing_time(results, rules).withColumn(
            "charge_us", F.lit(0).cast("long")
        )
    charge_us = F.when(
        F.lit(with_laps), F.col("adjusted_us") - F.col("time_us")
    ).otherwise(0)
    return (
        lap_adjusted_results(results, rules)
        .withColumn("charge_us", charge_us)
        .withColumn("time_us", F.col("time_us") + F.col("charge_us"))
        .drop("best_time_us", "best_laps", "adjusted_us")
    )


def subtract_bonus(time_col: str) -> Column:
    """Subtract ``bonus_s`` seconds from a time column, treating a null bonus as zero."""
    return F.col(time_col) - F.coalesce("bonus_s", F.lit(0)) * SECOND_US


def attach_stage_bonus(results: DataFrame, bonus_df: DataFrame) -> DataFrame:
    """Left join the rider's stage ``bonus_s`` onto each result, leaving null if there is none."""
    return results.join(bonus_df, RESULT_KEYS, "left")


def add_stage_net_time(results: DataFrame, bonus_df: DataFrame) -> DataFrame:
    """Add ``net_us``: each result's time minus the rider's bonus on that stage."""
    return attach_stage_bonus(results, bonus_df).withColumn(
        "net_us", subtract_bonus("time_us")
    )


def stage_net_times(data: RaceData) -> DataFrame:
    """Return each result with its net time, both with and without the lap charge."""
    adjusted_df = lap_adjusted_results(data.results, data.rules)
    return add_stage_net_time(adjusted_df, stage_bonus(data)).select(
        *STAGE_CATEGORY_KEYS,
        "bib",
        "status",
        "time_us",
        "adjusted_us",
        "bonus_s",
        "net_us",
        subtract_bonus("adjusted_us").alias("adjusted_net_us"),
    )


def rider_totals(
    results: DataFrame, rules: Rules = DEFAULT_RULES, **extra_aggs: Column
) -> DataFrame:
    """Aggregate per race and bib: ``results`` count, total time ``gross_us`` and ``extra_aggs``.

    Category and names may differ between a bib's rows. They are taken from the first row by
    stage, category and name, so the choice is deterministic.
    """
    if rules.min_stages is not None:
        extra_aggs["_stages"] = F.count_distinct("stage")
    totals_df = results.groupBy(*RIDER_KEYS).agg(
        F.min(F.struct("stage", "category", "last_name", "first_name")).alias("least"),
        F.count("*").alias("results"),
        F.sum("time_us").alias("gross_us"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    if rules.min_stages is not None:
        totals_df = totals_df.filter(F.col("_stages") >= rules.min_stages)
    rider_cols = ["least.category", "least.last_name", "least.first_name"]
    return totals_df.select(
        *RIDER_KEYS, *rider_cols, "results", "gross_us", *extra_aggs
    ).drop("_stages")


def gross_totals(data: RaceData) -> DataFrame:
    """Return each rider's total time before bonuses, both with and without the lap charge."""
    adjusted_df = lap_adjusted_results(data.results, data.rules)
    return rider_totals(adjusted_df, data.rules, adjusted_us=F.sum("adjusted_us"))


def add_overall_net_time(totals_df: DataFrame, bonus_df: DataFrame) -> DataFrame:
    """Add the rider's total ``bonus_s`` and ``net_us``, the gross total minus that bonus."""
    return (
        totals_df.join(bonus_df, RIDER_KEYS, "left")
        .fillna({"bonus_s": 0})
        .withColumn("net_us", subtract_bonus("gross_us"))
    )


def overall_times(data: RaceData) -> DataFrame:
    """Return each rider's gross and net totals per race, both with and without the lap charge."""
    net_df = add_overall_net_time(gross_totals(data), rider_bonus(data))
    return net_df.withColumn("adjusted_net_us", subtract_bonus("adjusted_us"))


def compute_classification_times(
    data: RaceData, with_laps: bool = False, **extra_aggs: Column
) -> DataFrame:
    """Return each rider's general classification ``time_us`` on the selected time basis."""
    results = apply_time_basis(data.results, with_laps, data.rules)
    totals_df = rider_totals(
        results, data.rules, charge_us=F.sum("charge_us"), **extra_aggs
    )
    return add_overall_net_time(totals_df, rider_bonus(data)).withColumnRenamed(
        "net_us", "time_us"
    )
