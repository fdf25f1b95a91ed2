"""Season rankings, career statistics and archive-wide approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from velotally.analysis import careers, estimates
from velotally.sources.archive import read_race_data, read_table, read_tables
from velotally.sources.store import Store, create_scratch_store


def season_rider_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Rank riders per season by the points earned from their overall positions."""
    return careers.season_rider_ranking(
        read_race_data(spark, archive), read_table(spark, archive, "races")
    )


def team_medal_table(spark: SparkSession, archive: str) -> DataFrame:
    """Rank teams per season by stage wins, second places and third places."""
    return careers.team_medal_table(
        *read_tables(spark, archive, "stage_results", "riders", "races")
    )


def rider_careers(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each rider's career starts, wins, abandons and seasons."""
    return careers.rider_careers(
        *read_tables(spark, archive, "stage_results", "riders", "races")
    )


def rider_form(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each rider's places over a rolling one-year window, for each day they raced."""
    return careers.rider_form(
        *read_tables(spark, archive, "stage_results", "riders", "race_stages")
    )


def top_ten_rivalries(spark: SparkSession, archive: str) -> DataFrame:
    """Return head-to-head records for riders who repeatedly finish in the top ten together."""
    return careers.top_ten_rivalries(
        *read_tables(spark, archive, "stage_results", "riders")
    )


def team_transfers(spark: SparkSession, archive: str) -> DataFrame:
    """Return rider transfers from one team to another between races."""
    return careers.team_transfers(*read_tables(spark, archive, "riders", "race_stages"))


def attrition_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize non-starters and abandons by season and category, with subtotals."""
    return careers.attrition_summary(
        *read_tables(spark, archive, "stage_results", "races")
    )


def approx_distinct_riders(
    spark: SparkSession, archive: str, store: Store | None = None
) -> DataFrame:
    """Estimate distinct riders by season and category, persisting the sketches in ``store``."""
    sketches_df = estimates.rider_sketches(
        *read_tables(spark, archive, "riders", "races")
    )
    stored_df = (store or create_scratch_store(spark)).replace_table(
        "rider_sketches", sketches_df
    )
    return estimates.estimate_distinct_riders(stored_df)


def approx_time_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Return approximate finishing time quantiles per stage and category."""
    return estimates.time_quantiles(read_table(spark, archive, "stage_results"))


def approx_frequent_teams(spark: SparkSession, archive: str) -> DataFrame:
    """Return the most frequent teams across all registrations, with approximate counts."""
    return estimates.frequent_teams(read_table(spark, archive, "riders"))


def approx_season_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate how many riders from each season registered again in each later season."""
    return estimates.season_retention(*read_tables(spark, archive, "riders", "races"))
