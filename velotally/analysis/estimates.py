"""Approximate archive-wide statistics that shuffle fixed-size sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.analysis.careers import season_category_cube, with_season
from velotally.analysis.record_audits import finishes
from velotally.schemas import STAGE_CATEGORY_KEYS

# Sketches of 2**14 entries have a standard error of about 0.8 %.
SKETCH_BITS = 14
QUANTILES = {"p10_us": 0.1, "p50_us": 0.5, "p90_us": 0.9}


def rider_sketches(roster: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the entry count and a HyperLogLog sketch of rider IDs per season and category."""
    # Hash the IDs first because the sketch ignores empty strings.
    rider_sketch = F.hll_sketch_agg(F.xxhash64("uci_id"), SKETCH_BITS)
    return (
        with_season(roster.dropna(subset=["uci_id", "category"]), races)
        .groupBy("season", "category")
        .agg(F.count("*").alias("entries"), rider_sketch.alias("sketch"))
    )


def estimate_distinct_riders(sketches: DataFrame) -> DataFrame:
    """Merge rider sketches from one or more loads into distinct count estimates with subtotals."""
    rider_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return season_category_cube(
        sketches, F.sum("entries").alias("entries"), rider_count.alias("people")
    )


def time_quantiles(results: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate finish time quantiles per stage and category.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("time_us", list(QUANTILES.values()), accuracy)
    quantile_columns = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        finishes(results)
        .groupBy(*STAGE_CATEGORY_KEYS)
        .agg(F.count("*").alias("finishers"), estimates.alias("estimates"))
        .select(*STAGE_CATEGORY_KEYS, "finishers", *quantile_columns)
    )


def frequent_teams(roster: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every team with at least ``min_share`` of all registrations.

    False positives are possible, but never below ``min_share / 2``: the frequent-items sketch is
    sized for an error under ``min_share / 8``, and the filter threshold is ``0.75 * min_share``.
    """
    top_teams = F.call_function(
        "approx_top_k", "team", F.lit(int(2 / min_share)), F.lit(int(32 / min_share))
    )
    return (
        roster.dropna(subset="team")
        .agg(F.count("*").alias("total"), top_teams.alias("top"))
        .select("total", F.inline("top").alias("team", "entries"))
        .filter(F.col("entries") >= 0.75 * min_share * F.col("total"))
        .drop("total")
    )


def season_retention(roster: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate how many of each season's riders registered again in each later season.

    Theta sketches support intersection, so the roster is scanned once and only one sketch per
    season needs to be compared.
    """
    sketches = (
        with_season(roster.dropna(subset="uci_id"), races)
        .groupBy("season")
        .agg(F.theta_sketch_agg(F.xxhash64("uci_id"), SKETCH_BITS).alias("sketch"))
    )
    seasons = sketches.agg(
        F.sort_array(F.collect_list(F.struct("season", "sketch"))).alias("all")
    )
    later_seasons = F.slice("all", F.col("index") + 2, F.size("all"))
    season_pairs = seasons.select(
        "all", F.posexplode("all").alias("index", "start")
    ).select("start", F.explode(later_seasons).alias("end"))
    cohort_size = F.theta_sketch_estimate("start.sketch")
    retained_count = F.theta_sketch_estimate(
        F.theta_intersection("start.sketch", "end.sketch")
    )
    return season_pairs.select(
        F.col("start.season").alias("from_season"),
        F.col("end.season").alias("to_season"),
        cohort_size.alias("people"),
        F.least(retained_count, cohort_size).alias("returning"),
    )
