"""Entity resolution, ratings, forecasts and suggestions.

Queries that accept a ``store`` use it to persist their holdout metrics or cluster profiles.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.models import (
    forecasts,
    identity,
    linkage,
    ratings,
    rider_types,
    sheet_mappings,
)
from velotally.sources.archive import read_table, read_tables
from velotally.sources.store import Store, create_scratch_store

log = logging.getLogger(__name__)

FIRST_HOLDOUT_SEASON = 2024
HOLDOUT_ENTRY_MODULUS = 10


def _save_model_output(
    name: str, fit_result: forecasts.FitResult, store: Store | None
) -> DataFrame:
    log.info("held-out quality of %s: %s", name, fit_result.quality)
    with (
        store or create_scratch_store(fit_result.rows.sparkSession)
    ).commit() as commit:
        commit.marks[f"quality.{name}"] = fit_result.quality
        return commit.overwrite(name, fit_result.rows)


def rider_identity_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Resolve each registration to a person by linking shared ids and licences."""
    return identity.rider_identity_clusters(read_table(spark, archive, "riders"))


def team_name_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Map each team name to its canonical spelling."""
    return identity.team_name_clusters(read_table(spark, archive, "riders"))


def rider_prestige(spark: SparkSession, archive: str) -> DataFrame:
    """Score riders based on the opponents they beat."""
    return ratings.rider_prestige(
        *read_tables(spark, archive, "stage_results", "riders")
    )


def rider_pace_ratings(spark: SparkSession, archive: str) -> DataFrame:
    """Rate each rider's pace, adjusted for the course and the strength of the field."""
    return ratings.rider_pace_ratings(
        *read_tables(spark, archive, "stage_results", "riders")
    )


def predict_abandons(
    spark: SparkSession, archive: str, store: Store | None = None
) -> DataFrame:
    """Predict the probability that each starter in the holdout seasons abandons."""
    tables = read_tables(spark, archive, "stage_results", "riders", "races")
    fit_result = forecasts.predict_abandons(*tables, FIRST_HOLDOUT_SEASON)
    return _save_model_output("abandon_forecast", fit_result, store)


def predict_stage_rank(
    spark: SparkSession, archive: str, store: Store | None = None
) -> DataFrame:
    """Predict each rider's finishing rank within the field for the holdout seasons."""
    tables = read_tables(spark, archive, "stage_results", "riders", "races")
    fit_result = forecasts.predict_stage_rank(*tables, FIRST_HOLDOUT_SEASON)
    return _save_model_output("rank_forecast", fit_result, store)


def cluster_rider_types(
    spark: SparkSession, archive: str, store: Store | None = None
) -> DataFrame:
    """Cluster regular riders into four types by their scoring and finishing rates."""
    rates_df = rider_types.compute_rider_rates(
        *read_tables(spark, archive, "stage_results", "award_placings", "riders")
    )
    with (store or create_scratch_store(spark)).commit() as commit:
        clustered_df = commit.overwrite(
            "rider_types", rider_types.cluster_rider_types(rates_df)
        )
        commit.overwrite("type_profiles", rider_types.type_profiles(clustered_df))
    return clustered_df


def recover_missing_rider_ids(
    spark: SparkSession, archive: str, store: Store | None = None
) -> DataFrame:
    """Suggest federation ids for registrations without one, and for a 10% evaluation holdout."""
    is_holdout = F.col("entry_id") % HOLDOUT_ENTRY_MODULUS == 0
    fit_result = linkage.recover_rider_ids(
        read_table(spark, archive, "riders"), is_holdout
    )
    return _save_model_output("suggested_ids", fit_result, store)


def suggest_sheet_mappings(spark: SparkSession, archive: str) -> DataFrame:
    """Suggest a mapping for each unmapped heading, title, rider class and column header."""
    return sheet_mappings.suggest_mappings(
        *read_tables(spark, archive, "sheet_cells", "category_maps", "riders")
    )
