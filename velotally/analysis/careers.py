"""Rider and team statistics across races and seasons, with riders identified by ``uci_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.operators import ordered
from velotally.operators.joins import attach
from velotally.operators.roster import attach_person_id, attach_roster
from velotally.operators.times import TIME_SORT_COLUMNS, compute_classification_times
from velotally.race_data import RaceData
from velotally.schemas import (
    CLASSIFICATION_KEYS,
    STAGE_CATEGORY_KEYS,
    RACE_KEYS,
    RESULT_KEYS,
    STAGE_KEYS,
)
from velotally.sources.scratch import materialize

SCORING_PLACES = 10
FORM_WINDOW_DAYS = 365
PAIRING_BLOCK = 1000


def with_season(df: DataFrame, races: DataFrame) -> DataFrame:
    """Add the ``season`` column, dropping rows with no matching race."""
    return attach(df, races.select(*RACE_KEYS, "season"), RACE_KEYS)


def season_category_cube(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate over a season and category cube, labeling each grouping set in ``level``."""
    levels = F.lit(["season_category", "season", "category", "total"])
    level = F.get(levels, F.grouping_id().cast("int")).alias("level")
    cube = df.cube("season", "category").agg(
        level, F.count("*").alias("_rows"), *aggregates
    )
    non_empty = cube.filter(F.col("_rows") > 0).drop("_rows")
    return non_empty.select(
        "level", *(name for name in non_empty.columns if name != "level")
    )


def best_places(
    results: DataFrame, roster: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return each rider's minimum ``place`` per ``group_keys`` (stage, or stage and category)."""
    min_place = F.min("place").alias("place")
    per_bib = results.dropna(subset="place").groupBy(*group_keys, "bib").agg(min_place)
    return (
        attach_person_id(per_bib, roster).groupBy(*group_keys, "uci_id").agg(min_place)
    )


def season_rider_ranking(data: RaceData, races: DataFrame) -> DataFrame:
    """Rank riders per season and category, scoring ten points for a win down to one for tenth."""
    top_finishers = ordered.top_n_per_group(
        compute_classification_times(data),
        CLASSIFICATION_KEYS,
        TIME_SORT_COLUMNS,
        SCORING_PLACES,
    )
    ranking_keys = ["season", "category"]
    rider_totals = (
        with_season(attach_person_id(top_finishers, data.roster), races)
        .groupBy(*ranking_keys, "uci_id")
        .agg(
            F.sum(SCORING_PLACES + 1 - F.col("pos")).alias("points"),
            F.count("*").alias("top_tens"),
            F.count_if(F.col("pos") == 1).alias("wins"),
        )
    )
    ranked = ordered.add_ranks(rider_totals, ranking_keys, [-F.col("points")], "uci_id")
    return ranked.select(*ranking_keys, "uci_id", "pos", "points", "top_tens", "wins")


def team_medal_table(
    results: DataFrame, roster: DataFrame, races: DataFrame
) -> DataFrame:
    """Rank each season's teams by stage wins, then second places, then third places."""
    medals = {"firsts": 1, "seconds": 2, "thirds": 3}
    place = F.col("place")
    podiums = (
        results.filter(place.between(1, 3))
        .select(*STAGE_CATEGORY_KEYS, "bib", "place")
        .distinct()
    )
    medal_counts = (
        with_season(
            attach_roster(podiums, roster, ["team"]).dropna(subset="team"), races
        )
        .groupBy("season", "team")
        .agg(
            *(
                F.count_if(place == medal_place).alias(name)
                for name, medal_place in medals.items()
            )
        )
    )
    ranked = ordered.add_ranks(
        medal_counts, ["season"], [-F.col(name) for name in medals], "team"
    )
    return ranked.select("season", "team", "pos", *medals)


def _longest_streak(seasons: Column) -> Column:
    """Return the length of the longest consecutive run in a sorted array of distinct values.

    Uses the gaps-and-islands technique: value minus index is constant within a run.
    """
    run_ids = F.transform(seasons, lambda season, index: season.cast("long") - index)
    return F.array_max(
        F.transform(
            run_ids,
            lambda run_id: F.size(run_ids) - F.size(F.array_remove(run_ids, run_id)),
        )
    )


def rider_careers(results: DataFrame, roster: DataFrame, races: DataFrame) -> DataFrame:
    """Summarize each rider's starts, wins, podiums, abandons and active seasons."""
    outcome_flags = {
        "wins": F.col("place") == 1,
        "podiums": F.col("place").between(1, 3),
        "abandons": F.col("status") == "DNF",
    }
    per_result = results.groupBy(*RESULT_KEYS).agg(
        *(F.bool_or(condition).alias(name) for name, condition in outcome_flags.items())
    )
    per_race = (
        attach_person_id(per_result, roster)
        .groupBy("uci_id", *STAGE_KEYS)
        .agg(*(F.bool_or(name).alias(name) for name in outcome_flags))
        .groupBy("uci_id", *RACE_KEYS)
        .agg(
            F.count("*").alias("stages"),
            *(F.count_if(name).alias(name) for name in outcome_flags),
        )
    )
    return (
        with_season(per_race, races)
        .groupBy("uci_id")
        .agg(
            F.count("*").alias("races"),
            *(F.sum(name).alias(name) for name in ("stages", *outcome_flags)),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.sort_array(F.collect_set("season")).alias("seasons"),
        )
        .withColumn("longest_run", _longest_streak(F.col("seasons")))
        .drop("seasons")
    )


def rider_form(
    results: DataFrame, roster: DataFrame, race_stages: DataFrame
) -> DataFrame:
    """Compute trailing one-year placing statistics for each date a rider finished a stage."""
    daily_stats = (
        best_places(results, roster, STAGE_KEYS)
        .transform(attach, race_stages.dropna(subset="stage_date"), STAGE_KEYS)
        .groupBy("uci_id", "stage_date")
        .agg(
            F.count("*").alias("finishes"),
            F.sum("place").alias("places"),
            F.min("place").alias("best"),
        )
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of result count.
    trailing_year = (
        Window.partitionBy("uci_id")
        .orderBy(F.unix_date("stage_date"))
        .rangeBetween(1 - FORM_WINDOW_DAYS, 0)
    )
    finish_count = F.sum("finishes").over(trailing_year)
    return daily_stats.select(
        "uci_id",
        "stage_date",
        finish_count.alias("finishes"),
        (F.sum("places").over(trailing_year) / finish_count).alias("mean_place"),
        F.min("best").over(trailing_year).alias("best_place"),
    )


def _rename_for_side(finishes: DataFrame, side: str, **extra_renames: str) -> DataFrame:
    renames = {name: f"{name}_{side}" for name in ("uci", "place", "skips")}
    return finishes.withColumnsRenamed(renames | extra_renames)


def top_ten_rivalries(results: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute head-to-head records for riders who shared a stage top ten in at least two races.

    A top ten normally yields 45 pairs, but ties are unbounded and can blow up the self-join. Each
    rider's largest race (by top-ten row count) is therefore excluded from pair generation. No
    rivalry is lost: rivals share at least two races, so they also share a smaller one. Meetings in
    the excluded races are then joined back for the candidate pairs only. To limit the remaining
    skew, large stage and category groups are hashed into blocks and joined per block pair.
    """
    top_finishers = materialize(
        best_places(
            results.filter(F.col("place").between(1, SCORING_PLACES)),
            roster,
            STAGE_CATEGORY_KEYS,
        )
    )
    with_race_size = attach(
        top_finishers, top_finishers.groupBy(*RACE_KEYS).count(), RACE_KEYS
    )
    excluded_races = with_race_size.groupBy("uci_id").agg(
        F.max(F.struct("count", "race_id"))["race_id"].alias("skips")
    )
    finishes = materialize(
        attach(top_finishers, excluded_races, ["uci_id"]).withColumnRenamed(
            "uci_id", "uci"
        )
    )
    finishes_a, finishes_b = (_rename_for_side(finishes, side) for side in "ab")
    candidates = finishes.filter(F.col("race_id") != F.col("skips"))
    num_blocks = F.ceil(F.count("*") / PAIRING_BLOCK).alias("blocks")
    replicated = attach(
        candidates,
        candidates.groupBy(*STAGE_CATEGORY_KEYS).agg(num_blocks),
        STAGE_CATEGORY_KEYS,
    ).select(
        *finishes.columns,
        F.pmod(F.xxhash64("uci"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"),
    )
    block_keys = ["block_a", "block_b"]
    pairs = (
        _rename_for_side(replicated, "a", own="block_a", met="block_b")
        .join(
            _rename_for_side(replicated, "b", own="block_b", met="block_a"),
            [*STAGE_CATEGORY_KEYS, *block_keys],
        )
        .filter(F.col("uci_a") < F.col("uci_b"))
        .drop(*block_keys)
    )
    lookup_keys = pairs.select(
        "uci_a", "uci_b", F.explode(F.array("skips_a", "skips_b")).alias("race_id")
    )
    excluded_race_pairs = (
        lookup_keys.distinct()
        .join(finishes_a, ["uci_a", *RACE_KEYS])
        .join(finishes_b, ["uci_b", *STAGE_CATEGORY_KEYS])
    )
    return (
        pairs.unionByName(excluded_race_pairs)
        .groupBy("uci_a", "uci_b")
        .agg(
            F.count("*").alias("meetings"),
            F.count_distinct("race_id").alias("races"),
            F.count_if(F.col("place_a") < F.col("place_b")).alias("a_ahead"),
            F.count_if(F.col("place_b") < F.col("place_a")).alias("b_ahead"),
        )
        .filter(F.col("races") > 1)
    )


def team_transfers(roster: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Count rider transfers for each pair of teams, based on consecutive registrations."""
    race_dates = (
        race_stages.groupBy(*RACE_KEYS).agg(F.min("stage_date").alias("date")).dropna()
    )
    registrations = roster.select(
        *RACE_KEYS, "entry_id", "uci_id", F.col("team").alias("to_team")
    ).dropna()
    transfers = ordered.add_running_measures(
        attach(registrations, race_dates, RACE_KEYS),
        ["uci_id"],
        ["date", "entry_id"],
        {"from_team": ordered.previous(F.col("to_team"))},
    ).filter(F.col("from_team") != F.col("to_team"))
    return transfers.groupBy("from_team", "to_team").agg(
        F.count("*").alias("moves"),
        F.count_distinct("uci_id").alias("people"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def attrition_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Count DNS and DNF results per season and category, with subtotals and a grand total."""
    has_dnf, has_dns = (
        F.count_if(F.col("status") == code) > 0 for code in ("DNF", "DNS")
    )
    per_race = (
        results.groupBy(*STAGE_CATEGORY_KEYS, "bib")
        .agg(has_dnf.alias("dnf"), (has_dns & ~has_dnf).alias("dns"))
        .groupBy(*CLASSIFICATION_KEYS)
        .agg(
            F.count("*").alias("listed"),
            F.count_if("dnf").alias("dnf"),
            F.count_if("dns").alias("dns"),
        )
    )
    sums = (F.sum(name).alias(name) for name in ("listed", "dnf", "dns"))
    rate = F.try_divide("dnf", F.col("listed") - F.col("dns"))
    return season_category_cube(with_season(per_race, races), *sums).withColumn(
        "abandon_rate", rate
    )
