"""Rider ratings that weight each result by the strength of the field.

Both algorithms are iterative. Riders in a field are never joined pairwise, so the cost of an
iteration is linear in the number of results, regardless of field size. People and fields get numeric
IDs first, and the edges between them are bucketed, so an iteration shuffles only (ID, value) pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.analysis.careers import best_places
from velotally.analysis.record_audits import finishes
from velotally.operators.buckets import Buckets
from velotally.operators.joins import attach
from velotally.operators.roster import attach_person_id
from velotally.schemas import STAGE_CATEGORY_KEYS, RACE_KEYS, RIDER_KEYS
from velotally.sources.scratch import materialize

PERSON_KEY = ["uci_id"]
# Approximate maximum number of riders aggregated in one party, and therefore in one task.
PARTY_SIZE = 50_000


def _add_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column and materialize the result, so the IDs are stable across reads."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def rider_prestige(
    results: DataFrame, roster: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on a graph where each rider beaten on a stage votes for each of its winners.

    A score is a uniform base score plus an earned score. Only winners have an earned score, so the
    iterations track only winners.
    """
    places_df = materialize(
        best_places(results.filter(F.col("place") >= 1), roster, STAGE_CATEGORY_KEYS)
    )
    is_winner = F.col("place") == 1
    wins_df = places_df.filter(is_winner).drop("place")
    fields_df = _add_row_ids(
        wins_df.groupBy(*STAGE_CATEGORY_KEYS).agg(F.count("*").alias("winners")),
        "field",
    )
    rides_df = materialize(
        attach(places_df, fields_df.hint("merge"), STAGE_CATEGORY_KEYS, "left").select(
            *PERSON_KEY,
            "field",
            is_winner.alias("won"),
            F.when(~is_winner, F.col("winners")).alias("gives"),
        )
    )
    people_df = _add_row_ids(
        rides_df.groupBy(*PERSON_KEY).agg(
            F.sum("gives").alias("given"), F.bool_or("won").alias("has_won")
        ),
        "person",
    )
    edges_df = materialize(
        attach(
            rides_df.dropna(subset="field"), people_df.hint("merge"), PERSON_KEY
        ).drop(*PERSON_KEY, "gives")
    )
    buckets = Buckets.for_rows(results.sparkSession, edges_df.count())
    votes_df = edges_df.filter(~F.col("won"))
    winners_df = buckets.store(
        edges_df.filter("won").select("field", "person"), "field"
    )
    votes_by_winners_df = buckets.store(votes_df.filter("has_won"), "person")
    field_totals_df = votes_df.groupBy("field").agg(
        F.sum(1 / F.col("given")).alias("shares"), F.count("*").alias("votes")
    )
    received_df = buckets.store(
        winners_df.join(field_totals_df.hint("merge"), "field")
        .groupBy("person")
        .agg(F.sum("shares").alias("shares"), F.sum("votes").alias("votes")),
        "person",
    )
    contribution = F.col("earned") / F.col("given")

    num_people = max(people_df.count(), 1)
    base_score = 1 / num_people
    earned_df = received_df.select("person", F.lit(0.0).alias("earned"))
    for _ in range(iterations):
        field_sums_df = buckets.send(
            earned_df, votes_by_winners_df, "person", "field", contribution
        )
        contributions_df = buckets.send(
            field_sums_df, winners_df, "field", "person", "value"
        )
        inflow = F.col("shares") * base_score + F.coalesce("value", F.lit(0.0))
        joined_df = received_df.join(
            contributions_df.hint("shuffle_hash"), "person", "left"
        )
        earned_df = buckets.store(
            joined_df.select("person", (inflow * damping).alias("earned")), "person"
        )
        # Scores sum to 1, so the remaining mass is distributed uniformly as the base score.
        base_score = (1 - earned_df.agg(_sum_or_zero("earned")).first()[0]) / num_people

    return (
        people_df.join(
            received_df.join(earned_df.hint("merge"), "person"), "person", "left"
        )
        .fillna(0)
        .select(*PERSON_KEY, "votes", (F.col("earned") + base_score).alias("prestige"))
    )


def rider_pace_ratings(
    results: DataFrame,
    roster: DataFrame,
    shrinkage: float = 10.0,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Estimate each person's lap time as a multiple of the average rider's on the same course.

    Fits ``log(time per lap) = course + person`` by least squares, with ``shrinkage`` as an L2
    penalty on the person terms. The course terms are eliminated, and the remaining system is
    solved by preconditioned conjugate gradients, using the Chronopoulos and Gear (1989) variant
    that needs one pass per iteration. The error of each log rating is at most ``tolerance``.

    Riders who finished the same courses of a race form a *party*. Values are propagated between
    people and courses through parties, so once per person and race rather than once per stage.
    """
    timed_df = finishes(results).filter((F.col("laps") > 0) & (F.col("time_us") > 0))
    entries_df = materialize(
        attach_person_id(
            _aggregate_course_legs(timed_df.dropna(subset=STAGE_CATEGORY_KEYS)), roster
        )
    )
    rides_df = entries_df.select(*RACE_KEYS, *PERSON_KEY, F.inline("legs"))
    agg_exprs = F.sum("rides").alias("finishes"), F.sum("pace").alias("pace")
    people_df = _add_row_ids(rides_df.groupBy(*PERSON_KEY).agg(*agg_exprs), "person")
    courses_df = _add_row_ids(
        rides_df.groupBy(*STAGE_CATEGORY_KEYS).agg(*agg_exprs), "course"
    )
    members_df, legs_df = _group_riders_into_parties(entries_df, people_df, courses_df)
    buckets = Buckets.for_rows(results.sparkSession, members_df.count())
    members_by_person_df, members_by_party_df = (
        buckets.store(members_df, key) for key in ("person", "party")
    )
    legs_by_party_df, legs_by_course_df = (
        buckets.store(legs_df, key) for key in ("party", "course")
    )
    weighted_value = F.col("rides") * F.col("value")

    def add_expected(person_df: DataFrame, course_sums_df: DataFrame) -> DataFrame:
        """Add ``expected``, the sum of the course means over each person's rides."""
        means_df = buckets.send(
            course_sums_df,
            legs_by_course_df,
            "course",
            "party",
            weighted_value / F.col("size"),
        )
        expected_df = buckets.send(
            means_df, members_by_party_df, "party", "person", "value"
        )
        return person_df.join(
            expected_df.toDF("person", "expected").hint("shuffle_hash"), "person"
        )

    state_df = buckets.store(
        add_expected(
            people_df, courses_df.select("course", F.col("pace").alias("value"))
        )
        .select(
            "person", "finishes", (F.col("pace") - F.col("expected")).alias("residual")
        )
        .withColumns(dict.fromkeys(("rating", "direction", "effect"), F.lit(0.0))),
        "person",
    )
    residual = F.col("residual")
    precond_residual = residual / (F.col("finishes") + shrinkage)
    precond_matvec = residual - F.col("expected")

    alpha = gamma = None
    for _ in range(max_iterations):
        party_sums_df = buckets.send(
            state_df, members_by_person_df, "person", "party", precond_residual
        )
        course_sums_df = buckets.send(
            party_sums_df, legs_by_party_df, "party", "course", weighted_value
        )
        state_df = buckets.store(add_expected(state_df, course_sums_df), "person")
        stats = state_df.agg(
            _sum_or_zero(residual * precond_residual).alias("energy"),
            _sum_or_zero(precond_matvec * precond_residual).alias("curvature"),
            F.max(F.abs(residual)).alias("largest"),
        ).first()
        # The system is diagonally dominant by a margin of `shrinkage`, which bounds the error.
        if (stats["largest"] or 0.0) <= tolerance * shrinkage:
            ratings_df = state_df.join(
                people_df.select("person", *PERSON_KEY).hint("merge"), "person"
            )
            return ratings_df.select(
                *PERSON_KEY, "finishes", F.exp("rating").alias("pace_factor")
            )

        beta = stats["energy"] / gamma if gamma else 0.0
        gamma = stats["energy"]
        alpha = gamma / (stats["curvature"] - (beta * gamma / alpha if alpha else 0.0))
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = precond_matvec + beta * F.col("effect")
        state_df = state_df.select(
            "person",
            "finishes",
            (residual - alpha * direction_matvec).alias("residual"),
            (F.col("rating") + alpha * direction).alias("rating"),
            direction.alias("direction"),
            direction_matvec.alias("effect"),
        )
    raise ArithmeticError(
        f"the pace ratings did not converge in {max_iterations} iterations"
    )


def _aggregate_course_legs(timed: DataFrame) -> DataFrame:
    """Collect ``legs`` per race and bib: each course with its ride count and summed log pace."""
    total_log_pace = F.sum(F.log(F.col("time_us") / F.col("laps")))
    leg = F.struct("stage", "category", "rides", "pace")
    return (
        timed.repartition(*RIDER_KEYS)
        .groupBy(*STAGE_CATEGORY_KEYS, "bib")
        .agg(F.count("*").alias("rides"), total_log_pace.alias("pace"))
        .groupBy(*RIDER_KEYS)
        .agg(F.sort_array(F.collect_list(leg)).alias("legs"))
    )


def _group_riders_into_parties(
    entries: DataFrame, people_df: DataFrame, courses_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each ``party``, and its ``rides`` per member on each course."""
    route_keys = [*RACE_KEYS, "stage", "category", "rides"]
    rider_routes_df = entries.select(
        *RACE_KEYS, *PERSON_KEY, "legs.stage", "legs.category", "legs.rides"
    )
    num_parts = F.ceil(F.count("*") / PARTY_SIZE).alias("parts")
    routes_df = _add_row_ids(
        rider_routes_df.groupBy(*route_keys).agg(num_parts), "route"
    )
    stride = (routes_df.agg(F.max("route")).first()[0] or 0) + 1
    party_id = (F.col("route") + F.col("part") * stride).alias("party")

    salted_riders_df = attach(
        rider_routes_df, routes_df.hint("merge"), route_keys
    ).withColumn("part", F.pmod(F.xxhash64(*PERSON_KEY), "parts"))
    members_df = attach(
        salted_riders_df.select(*PERSON_KEY, party_id),
        people_df.hint("merge"),
        PERSON_KEY,
    )
    party_courses_df = routes_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).select(*RACE_KEYS, party_id, F.inline(F.arrays_zip("stage", "category", "rides")))
    legs_df = attach(party_courses_df, courses_df.hint("merge"), STAGE_CATEGORY_KEYS)
    return (
        materialize(members_df.select("person", "party")),
        materialize(
            legs_df.select("party", "course", "rides", F.col("finishes").alias("size"))
        ),
    )
