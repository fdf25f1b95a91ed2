"""Forecasts for later seasons from models trained on earlier ones.

The features are target encodings: the historical mean label of a rider, category or recurring
race, smoothed towards the global mean where data is sparse. Each training row's encodings exclude
its own race to prevent target leakage.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.models.linear import fit_linear, logistic, logit
from velotally.operators import ordered
from velotally.operators.joins import attach, materialize_lookup
from velotally.operators.roster import flag_registered, get_latest_registrations
from velotally.schemas import STAGE_CATEGORY_KEYS, RACE_KEYS, RESULT_KEYS, RIDER_KEYS
from velotally.sources.scratch import materialize


@dataclass(frozen=True)
class FitResult:
    """A model's predictions for unseen rows, and its evaluation metrics."""

    rows: DataFrame
    quality: dict


def predict_abandons(
    results: DataFrame, roster: DataFrame, races: DataFrame, from_season: int
) -> FitResult:
    """Predict each start's abandon probability from ``from_season`` on, by logistic regression."""
    status = F.col("status")
    starts = (
        results.filter(~status.eqNullSafe("DNS"))
        .groupBy(*RESULT_KEYS)
        .agg(F.max(status.eqNullSafe("DNF").cast("double")).alias("label"))
    )
    categories = results.groupBy(*RESULT_KEYS).agg(F.min("category").alias("category"))
    starters = flag_registered(starts.join(categories, RESULT_KEYS), roster, ["uci_id"])
    examples, global_mean = _prepare_examples(
        starters, races, from_season, default=0.0, details=["race_name"]
    )

    prior_weights = {"uci_id": 20.0, "category": 200.0, "race_name": 200.0}
    examples = _add_target_encodings(examples, prior_weights, global_mean)
    probability, weights = F.lit(global_mean), {}
    if 0 < global_mean < 1:
        features = {
            key: logit(F.col(f"{key}_record")) - logit(F.lit(global_mean))
            for key in prior_weights
        }
        # Leaving a race out makes a large group's encoding anti-correlated with that race's labels.
        # A negative weight could only be fitting that leakage, so bound the weights at zero.
        lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
        estimator = LogisticRegression(
            regParam=1e-3, lowerBoundsOnCoefficients=lower_bounds
        )
        score, weights = fit_linear(estimator, examples.filter("known"), features)
        probability = logistic(score)

    test_df = examples.filter(~F.col("known")).withColumn("probability", probability)
    metrics = (
        test_df.agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("label") == 1).alias("abandons"),
            F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
        )
        .first()
        .asDict()
    )
    if 0 < metrics["abandons"] < metrics["rows"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["area_under_roc"] = evaluator.evaluate(test_df)
    predictions = test_df.select(
        *RESULT_KEYS, (F.col("label") == 1).alias("abandoned"), "probability"
    )
    return FitResult(predictions, {**metrics, "weights": weights})


def predict_stage_rank(
    results: DataFrame, roster: DataFrame, races: DataFrame, from_season: int
) -> FitResult:
    """Predict each rider's percent rank from ``from_season`` on, by linear regression."""
    # Keep unplaced riders so that the field strength feature does not leak who finished.
    places = (
        results.repartition(*RIDER_KEYS)
        .groupBy(*STAGE_CATEGORY_KEYS, "bib")
        .agg(F.min("place").alias("place"))
    )
    entrants = places.join(
        get_latest_registrations(roster, ["uci_id"]), RIDER_KEYS, "left"
    )
    is_unplaced = F.col("place").isNull()
    placed_count = ordered.overall(F.sum, (~is_unplaced).cast("int"))
    ranked = ordered.add_ranks(
        entrants, STAGE_CATEGORY_KEYS, [is_unplaced, "place"], "bib", size=placed_count
    )
    percent_rank = F.when(
        ~is_unplaced, F.try_divide(F.col("pos") - 1, F.col("size") - 1)
    )
    labelled_df = ranked.select(
        *STAGE_CATEGORY_KEYS, "bib", "uci_id", percent_rank.alias("label")
    )
    examples, global_mean = _prepare_examples(
        labelled_df, races, from_season, default=0.5
    )
    is_training_row = F.col("known") & F.col("label").isNotNull()
    has_training_data = not examples.filter(is_training_row).isEmpty()

    examples = _add_target_encodings(examples, {"uci_id": 1.0}, global_mean)
    field_strengths = examples.groupBy(*STAGE_CATEGORY_KEYS).agg(
        F.avg("uci_id_record").alias("field_record")
    )
    examples = materialize(
        attach(examples.drop("uci_id"), field_strengths, STAGE_CATEGORY_KEYS)
    )
    score, weights = F.lit(global_mean), {}
    if has_training_data:
        features = {name: F.col(f"{name}_record") for name in ("uci_id", "field")}
        score, weights = fit_linear(
            LinearRegression(regParam=1e-4), examples.filter(is_training_row), features
        )

    predictions = examples.filter(~F.col("known") & F.col("label").isNotNull()).select(
        *STAGE_CATEGORY_KEYS,
        "bib",
        F.col("label").alias("share"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("predicted"),
    )
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted") - F.col("share"))).alias("mean_absolute_error"),
        F.avg(F.abs(global_mean - F.col("share"))).alias("error_of_a_constant"),
    ).first()
    return FitResult(predictions, {**metrics.asDict(), "weights": weights})


def _prepare_examples(
    labelled_df: DataFrame,
    races: DataFrame,
    from_season: int,
    default: float,
    details: Sequence[str] = (),
) -> tuple[DataFrame, float]:
    """Join the race columns in ``details`` and flag rows from training seasons as ``known``.

    Also returns the mean training label, or ``default`` if there are no training labels.
    """
    race_lookup = races.select(
        *RACE_KEYS, *details, (F.col("season") < from_season).alias("known")
    )
    examples = materialize(
        attach(labelled_df, materialize_lookup(race_lookup), RACE_KEYS)
    )
    global_mean = examples.filter("known").agg(F.avg("label")).first()[0]
    return examples, default if global_mean is None else global_mean


def _add_target_encodings(
    examples: DataFrame, prior_weights: Mapping[str, float], global_mean: float
) -> DataFrame:
    """Add ``<key>_record``: the key's mean label over training races other than the row's own.

    Each encoding is smoothed towards ``global_mean``, using its prior weight as the pseudo-count.
    """
    encoded_df = examples
    for key, prior_weight in prior_weights.items():
        training_label = F.when(F.col("known"), F.col("label"))
        race_totals = (
            examples.dropna(subset=key)
            .groupBy(key, *RACE_KEYS)
            .agg(
                F.count(training_label).alias("own_rows"),
                F.sum(training_label.otherwise(0)).alias("own_sum"),
            )
        )
        key_totals = race_totals.groupBy(key).agg(
            F.sum("own_rows").alias("rows"), F.sum("own_sum").alias("sum")
        )
        encoding = (F.col("sum") - F.col("own_sum") + prior_weight * global_mean) / (
            F.col("rows") - F.col("own_rows") + prior_weight
        )
        encodings = attach(race_totals, key_totals, [key]).select(
            key, *RACE_KEYS, encoding.alias(f"{key}_record")
        )
        encoded_df = attach(encoded_df, encodings, [key, *RACE_KEYS], "left").fillna(
            {f"{key}_record": global_mean}
        )
    return materialize(encoded_df)
