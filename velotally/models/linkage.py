"""Record linkage to recover missing federation ids for registrations.

Registrations are never compared pairwise. Each match key, such as the licence or the name and
team, is looked up among the registrations with a known id and votes for its most frequent id. A
logistic regression trained on those registrations learns the weight of each match key.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.names import match_form
from velotally.models.forecasts import FitResult
from velotally.models.linear import fit_linear, logistic
from velotally.operators import ordered
from velotally.operators.joins import attach
from velotally.sources.scratch import materialize

# Maps each match key to the columns that must all be equal for a match.
MATCH_KEYS = {
    "licence": ("licence",),
    "name": ("first_name", "last_name"),
    "name_and_team": ("first_name", "last_name", "team"),
    "name_and_class": ("first_name", "last_name", "rider_class"),
    "first_name_and_email": ("first_name", "email"),
    "last_name_and_email": ("last_name", "email"),
    "first_name_and_birthday": ("first_name", "birthday"),
    "last_name_and_birthday": ("last_name", "birthday"),
}
_MATCH_KEY_COLUMNS = ["value", "clue"]


def recover_rider_ids(
    roster: DataFrame, holdout_condition: Column, min_confidence: float = 0.5
) -> FitResult:
    """Suggest a ``uci_id`` for each registration without one, or null if no match is confident.

    Ids of rows that satisfy ``holdout_condition`` are masked from the model and used to evaluate it.
    """
    is_held_out = holdout_condition & F.col("uci_id").isNotNull()
    masked_roster = roster.withColumn("uci_id", F.when(~is_held_out, F.col("uci_id")))
    candidates = materialize(
        _generate_candidates(materialize(_extract_match_keys(masked_roster)))
    )

    train_df = candidates.dropna(subset="uci_id").withColumn(
        "label", F.col("candidate") == F.col("uci_id")
    )
    features = _build_match_features()
    positive_rate = train_df.agg(F.avg(F.col("label").cast("int"))).first()[0]
    if positive_rate is not None and 0 < positive_rate < 1:
        score, weights = fit_linear(
            LogisticRegression(regParam=1e-3, tol=1e-4), train_df, features
        )
        confidence = logistic(score)
    else:
        # Training needs both classes, so fall back to the two high-precision match keys.
        confidence = F.greatest(features["licence"], features["name_and_team"])
        weights = {}

    suggestions = (
        candidates.filter(F.col("uci_id").isNull() & (confidence >= min_confidence))
        .groupBy("entry_id")
        .agg(
            F.min(F.struct(-confidence, "candidate"))["candidate"].alias(
                "suggested_uci_id"
            )
        )
    )
    unresolved_df = roster.filter(is_held_out | F.col("uci_id").isNull())
    predictions = unresolved_df.select(
        "entry_id", is_held_out.alias("hidden"), "uci_id"
    ).join(suggestions, "entry_id", "left")
    metrics = predictions.agg(
        F.count_if("hidden").alias("hidden"),
        F.count_if(F.col("suggested_uci_id") == F.col("uci_id")).alias("right"),
        F.count_if(F.col("suggested_uci_id") != F.col("uci_id")).alias("wrong"),
    ).first()
    return FitResult(
        predictions.drop("uci_id"), {**metrics.asDict(), "weights": weights}
    )


def _extract_match_keys(roster: DataFrame) -> DataFrame:
    """Return one row per registration and match key whose columns are all non-null."""
    match_columns = sorted(
        {name for columns in MATCH_KEYS.values() for name in columns}
    )
    normalized = roster.select(
        "entry_id", "uci_id", *(match_form(F.col(c)).alias(c) for c in match_columns)
    )
    key_hashes = (
        F.when(F.concat(*columns).isNotNull(), F.xxhash64(*columns))
        for columns in MATCH_KEYS.values()
    )
    exploded = normalized.select(
        "entry_id", "uci_id", F.posexplode(F.array(*key_hashes)).alias("clue", "value")
    )
    return exploded.dropna(subset="value")


def _generate_candidates(match_keys: DataFrame) -> DataFrame:
    """Return one row per registration and candidate id, with all of the registration's ``votes``.

    A registration with a known id must not vote for itself. Subtracting its own count can only
    promote the second-ranked id, so keeping the top two ids per match key gives an exact result.
    """
    id_counts = (
        match_keys.dropna(subset="uci_id")
        .groupBy(*_MATCH_KEY_COLUMNS, "uci_id")
        .agg(F.count("*").alias("times"))
    )
    key_totals = id_counts.groupBy(*_MATCH_KEY_COLUMNS).agg(
        F.sum("times").alias("total")
    )
    top_ids = (
        ordered.top_n_per_group(
            id_counts, _MATCH_KEY_COLUMNS, [-F.col("times"), "uci_id"], 2
        )
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("times", "uci_id")).alias("leaders"))
        .join(key_totals, _MATCH_KEY_COLUMNS)
    )

    def exclude_own_vote(candidate: Column) -> Column:
        own_count = candidate["uci_id"].eqNullSafe(F.col("uci_id")).cast("int")
        return F.struct(
            (own_count - candidate["times"]).alias("deficit"),
            candidate["uci_id"].alias("id"),
        )

    match_count = -F.col("best.deficit")
    total_excluding_self = F.col("total") - F.col("uci_id").isNotNull().cast("int")
    vote = F.struct(
        "clue",
        "best.id",
        match_count.alias("times"),
        (match_count / total_excluding_self).alias("share"),
    )
    return (
        attach(match_keys, top_ids, _MATCH_KEY_COLUMNS)
        .withColumn("best", F.array_min(F.transform("leaders", exclude_own_vote)))
        .filter(match_count > 0)
        .groupBy("entry_id", "uci_id")
        .agg(F.collect_list(vote).alias("votes"))
        .withColumn("candidate", F.explode(F.array_distinct("votes.id")))
    )


def _build_match_features() -> dict[str, Column]:
    """Build each match key's vote share for and against the candidate, plus a log support count."""
    features = {}
    for key_idx, name in enumerate(MATCH_KEYS):
        vote = F.get("votes", F.array_position("votes.clue", key_idx).cast("int") - 1)
        supports_candidate = vote["id"] == F.col("candidate")
        features[name] = F.when(supports_candidate, vote["share"]).otherwise(0.0)
        features[f"against_{name}"] = F.when(
            ~supports_candidate, vote["share"]
        ).otherwise(0.0)
    supporting_votes = F.filter("votes", lambda vote: vote["id"] == F.col("candidate"))
    features["sightings"] = F.log(F.array_max(supporting_votes["times"]))
    return features
