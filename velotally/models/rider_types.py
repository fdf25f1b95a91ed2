"""K-means clustering of riders into types, such as sprinters and climbers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.columns import union_sources
from velotally.operators.roster import attach_person_id
from velotally.schemas import RESULT_KEYS, STAGE_KEYS
from velotally.sources.scratch import materialize

RATE_COLUMNS = ["sprint_rate", "climb_rate", "podium_rate", "abandon_rate"]
# Award types for intermediate sprints and climbs.
SPRINT, CLIMB = "Sprint", "Berg"


def compute_rider_rates(
    results_df: DataFrame,
    placings_df: DataFrame,
    roster: DataFrame,
    min_stages: int = 10,
) -> DataFrame:
    """Compute sprint, climb, podium and abandon rates for riders with at least ``min_stages`` stages."""
    events_df = union_sources(
        results_df.select(
            *RESULT_KEYS,
            F.lit(True).alias("rode"),
            F.col("place").between(1, 3).alias("podium_rate"),
            (F.col("status") == "DNF").alias("abandon_rate"),
        ),
        placings_df.select(
            *RESULT_KEYS,
            (F.col("award_type") == SPRINT).alias("sprint_rate"),
            (F.col("award_type") == CLIMB).alias("climb_rate"),
        ),
    )
    return (
        attach_person_id(events_df.distinct(), roster)
        .groupBy("uci_id", *STAGE_KEYS)
        .agg(*(F.bool_or(name).alias(name) for name in ("rode", *RATE_COLUMNS)))
        .filter("rode")
        .groupBy("uci_id")
        .agg(
            F.count("*").alias("stages"),
            *((F.count_if(name) / F.count("*")).alias(name) for name in RATE_COLUMNS),
        )
        .filter(F.col("stages") >= min_stages)
    )


def cluster_rider_types(
    rates_df: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each rider's ``cluster``, using the seeded k-means run with the lowest training cost."""
    rates_df = materialize(rates_df)
    features_df = rates_df.withColumn(
        "features", array_to_vector(F.array(*RATE_COLUMNS))
    )
    if features_df.isEmpty():
        return rates_df.withColumn("cluster", F.lit(0))
    models = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        ).fit(features_df)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def type_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the rider count and mean rates of each cluster."""
    mean_exprs = (F.avg(name).alias(name) for name in RATE_COLUMNS)
    return clustered_df.groupBy("cluster").agg(
        F.count("*").alias("riders"), *mean_exprs
    )
