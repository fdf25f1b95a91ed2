"""Timing feed transformations. Each message holds one rider's complete result for one stage.

Messages can arrive late, duplicated or out of order, so the latest one is determined only by
``sent_at``, with ``msg_id`` as the tiebreaker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.durations import utc_date
from velotally.operators import ordered
from velotally.operators.columns import union_sources
from velotally.operators.joins import attach
from velotally.schemas import RESULT_KEYS, STAGE_KEYS

WITHDRAWN = "withdrawn"
SEND_ORDER = ["sent_at", "msg_id"]
RESULT_FIELDS = ["category", "laps", "time_us", "status"]


def _message_struct() -> Column:
    return F.struct(*SEND_ORDER, "msg_type", *RESULT_FIELDS)


def get_latest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the latest message per race, stage and bib, which may be a withdrawal.

    Can be applied incrementally: rerunning on its output plus new messages equals a full recompute.
    """
    return (
        feed_df.groupBy(*RESULT_KEYS)
        .agg(F.max(_message_struct()).alias("latest"))
        .select(*RESULT_KEYS, "latest.*")
    )


def current_results(latest_df: DataFrame) -> DataFrame:
    """Return the current results from the latest messages, excluding withdrawals."""
    active_df = latest_df.filter(F.col("msg_type") != WITHDRAWN)
    return active_df.select(*RESULT_KEYS, "msg_id", "msg_type", *RESULT_FIELDS)


def apply_corrections(results_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Upsert the latest messages, replacing or deleting all rows of each reported rider and stage."""
    unchanged_df = attach(
        results_df, latest_df.select(*RESULT_KEYS), RESULT_KEYS, "left_anti"
    )
    return union_sources(
        unchanged_df, current_results(latest_df).select(*RESULT_KEYS, *RESULT_FIELDS)
    )


def results_as_of_stage_day(feed_df: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Return the results as of midnight UTC after each stage, with a ``changed_later`` flag."""
    stage_dates_df = race_stages.filter(F.col("stage_date").isNotNull()).select(
        *STAGE_KEYS, "stage_date"
    )
    is_before_cutoff = utc_date(F.col("received_at")) <= F.col("stage_date")
    snapshots_df = (
        attach(feed_df, stage_dates_df, STAGE_KEYS)
        .groupBy(*RESULT_KEYS)
        .agg(
            F.max(F.when(is_before_cutoff, _message_struct())).alias("known"),
            F.max(_message_struct()).alias("final"),
        )
    )
    known_cols, final_cols = (
        [f"{prefix}.{name}" for name in RESULT_FIELDS] for prefix in ("known", "final")
    )
    has_changed = (F.col("final.msg_type") == WITHDRAWN) | (
        F.struct(*known_cols) != F.struct(*final_cols)
    )
    return snapshots_df.filter(F.col("known.msg_type") != WITHDRAWN).select(
        *RESULT_KEYS, "known.msg_id", *known_cols, has_changed.alias("changed_later")
    )


def result_history(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid until the next change or withdrawal."""
    state = F.struct(
        (F.col("msg_type") == WITHDRAWN).alias("withdrawn"), *RESULT_FIELDS
    )
    messages_df = feed_df.select(
        *RESULT_KEYS, *SEND_ORDER, state.alias("state")
    ).distinct()
    changes_df = ordered.add_running_measures(
        messages_df,
        RESULT_KEYS,
        SEND_ORDER,
        {"before": ordered.previous(F.col("state"))},
    ).filter(~F.col("state").eqNullSafe(F.col("before")))

    starts_version = ~F.col("state.withdrawn")
    version_measures = {
        "version": ordered.total(starts_version.cast("int")),
        "valid_to": ordered.following(F.col("sent_at")),
    }
    return (
        ordered.add_running_measures(
            changes_df.drop("before"), RESULT_KEYS, SEND_ORDER, version_measures
        )
        .filter(starts_version)
        .select(
            *RESULT_KEYS,
            F.col("version").cast("int"),
            *(f"state.{name}" for name in RESULT_FIELDS),
            F.col("sent_at").alias("valid_from"),
            "valid_to",
        )
    )
