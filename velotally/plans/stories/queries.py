"""Stage results, interim standings and comparisons of alternative scoring rules."""

from pyspark.sql import DataFrame, SparkSession

from velotally.analysis import official_results, race_stories, road_rules
from velotally.schemas import STAGE_CATEGORY_KEYS
from velotally.sources.archive import read_race_data, read_table, read_tables
from velotally.sources.store import create_scratch_store


def stage_classification(spark: SparkSession, archive: str) -> DataFrame:
    """Return the finishers per stage and category, with laps down and the gap to the winner."""
    return race_stories.stage_classification(
        read_table(spark, archive, "stage_results")
    )


def finish_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Return the groups of riders who finished together."""
    return race_stories.finish_groups(read_table(spark, archive, "stage_results"))


def standings_after_each_stage(spark: SparkSession, archive: str) -> DataFrame:
    """Return the general classification after each stage."""
    race_stages = read_table(spark, archive, "race_stages")
    return race_stories.standings_after_each_stage(
        read_race_data(spark, archive), race_stages
    )


def points_leaders_by_stage(spark: SparkSession, archive: str) -> DataFrame:
    """Return the leader of each points competition after each stage, flagging lead changes."""
    race_stages = read_table(spark, archive, "race_stages")
    return race_stories.points_leaders_by_stage(
        read_race_data(spark, archive), race_stages
    )


def finishers_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the general classification of the riders who completed every stage."""
    return race_stories.finishers_standings(read_race_data(spark, archive))


def team_method_comparison(spark: SparkSession, archive: str) -> DataFrame:
    """Compare team rankings under both scoring methods, and among full teams only."""
    quotas = read_table(spark, archive, "team_quotas")
    return race_stories.team_method_comparison(read_race_data(spark, archive), quotas)


def scoring_rule_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Measure how bonuses and the lap adjustment affect each classification and its winner."""
    return race_stories.scoring_rule_impact(read_race_data(spark, archive))


def points_standings_by_entered_type(spark: SparkSession, archive: str) -> DataFrame:
    """Show which riders gain when a placing is credited for every award type on its lap."""
    return race_stories.points_standings_by_entered_type(read_race_data(spark, archive))


def federation_rule_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Rank riders and teams using bunch times, time limits, exclusions and tie-breaks."""
    config_tables = read_tables(
        spark, archive, "race_stages", "team_quotas", "stage_rules"
    )
    return road_rules.federation_standings(
        read_race_data(spark, archive), *config_tables
    )


def federation_stage_results(spark: SparkSession, archive: str) -> DataFrame:
    """Return official stage results, ranked in the judges' order with corrected and bunch times."""
    tables = read_tables(spark, archive, "stage_results", "stage_rules")
    store = create_scratch_store(spark)
    official_results.store_official_results(*tables, store)
    return store.read("official_results").select(
        *STAGE_CATEGORY_KEYS, "bib", "outcome", "pos", "time_us"
    )
