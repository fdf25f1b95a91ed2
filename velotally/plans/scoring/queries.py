"""Queries for the standings and the intermediate datasets they are built from."""

from pyspark.sql import DataFrame, SparkSession

from velotally.operators import awards, standings, teams, times, views
from velotally.sources.archive import read_race_data, read_table
from velotally.sources.store import create_scratch_store


def individual_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Store and return the general classification for each race and category."""
    ranked_df = standings.individual_standings(read_race_data(spark, archive))
    return create_scratch_store(spark).replace_table("individual_standings", ranked_df)


def individual_standings_with_laps(spark: SparkSession, archive: str) -> DataFrame:
    """Return the general classification with a time charge for missed laps."""
    return standings.individual_standings(
        read_race_data(spark, archive), with_laps=True
    )


def points_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Store and return the standings for each points competition."""
    ranked_df = standings.points_standings(read_race_data(spark, archive))
    return create_scratch_store(spark).replace_table("points_standings", ranked_df)


def _compute_team_standings(
    spark: SparkSession, archive: str, method: str
) -> DataFrame:
    quotas = read_table(spark, archive, "team_quotas")
    ranked_df = standings.team_standings(read_race_data(spark, archive), quotas, method)
    return create_scratch_store(spark).replace_table("team_standings", ranked_df)


def team_standings_overall(spark: SparkSession, archive: str) -> DataFrame:
    """Store and return team standings based on the overall times of each team's best riders."""
    return _compute_team_standings(spark, archive, "overall")


def team_standings_by_stage(spark: SparkSession, archive: str) -> DataFrame:
    """Store and return team standings based on each team's best times per stage."""
    return _compute_team_standings(spark, archive, "by_stage")


def standings_views(spark: SparkSession, archive: str) -> DataFrame:
    """Register the nine catalog views and query each one's row count and total per race in SQL."""
    views.register_archive_views(spark, archive)
    return spark.sql(views.VIEW_SUMMARY_SQL)


def rider_awards(spark: SparkSession, archive: str) -> DataFrame:
    """Return each awarded credit with the rider and team that earned it."""
    return awards.rider_awards(read_race_data(spark, archive))


def rider_bonus(spark: SparkSession, archive: str) -> DataFrame:
    """Return bonus seconds per rider and race."""
    return awards.rider_bonus(read_race_data(spark, archive))


def stage_bonus(spark: SparkSession, archive: str) -> DataFrame:
    """Return bonus seconds per rider and stage."""
    return awards.stage_bonus(read_race_data(spark, archive))


def stage_best(spark: SparkSession, archive: str) -> DataFrame:
    """Return the minimum time and maximum lap count per stage and category."""
    return times.stage_best(
        times.penalize_missing_time(read_table(spark, archive, "stage_results"))
    )


def lap_adjusted_results(spark: SparkSession, archive: str) -> DataFrame:
    """Return each result with its time adjusted for missed laps."""
    adjusted_df = times.lap_adjusted_results(
        read_table(spark, archive, "stage_results")
    )
    return adjusted_df.select(*views.LAP_ADJUSTED_COLUMNS)


def stage_net_times(spark: SparkSession, archive: str) -> DataFrame:
    """Return each result with its stage bonus and net time, with and without the lap charge."""
    return times.stage_net_times(read_race_data(spark, archive))


def overall_times(spark: SparkSession, archive: str) -> DataFrame:
    """Return each rider's gross and net totals, with and without the lap charge."""
    return times.overall_times(read_race_data(spark, archive))


def overall_times_with_team(spark: SparkSession, archive: str) -> DataFrame:
    """Return each registered rider's total time and whether it counts towards the team time."""
    quotas = read_table(spark, archive, "team_quotas")
    return teams.overall_times_with_team(read_race_data(spark, archive), quotas)
