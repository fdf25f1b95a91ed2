"""Streaming jobs that monitor the timing feed: archiving, activity metrics and alerts for officials.

Each batch reads stored messages only for its own races and for a time range around its messages.
Send times are stored as ``sent_us``, because Parquet statistics allow page skipping on a plain
numeric column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions.arithmetic import floor_div
from velotally.functions.durations import MINUTE_US, period_index, utc_date
from velotally.operators.feed import SEND_ORDER, WITHDRAWN
from velotally.operators.joins import attach, build_range_predicate, build_race_filter
from velotally.operators.roster import flag_registered
from velotally.parallel import repartition_for_file_io
from velotally.schemas import RACE_KEYS, RESULT_KEYS, RIDER_KEYS, STAGE_KEYS
from velotally.sources.scratch import materialize, materialize_with_metrics
from velotally.sources.store import Commit
from velotally.streaming.sink import StreamingJob

MESSAGE_KEYS = ["race_id", "msg_id"]
LATE_THRESHOLD_US = 10 * MINUTE_US
ACTIVITY_WINDOW_US = 10 * MINUTE_US
SESSION_GAP_US = 15 * MINUTE_US
CONFIRMATION_TIMEOUT_US = 30 * MINUTE_US
JURY_RESPONSE_TYPES = ("confirmed", "corrected", WITHDRAWN)
APPROVED = "Ja"
IDS_PER_FILE = 2_000_000


def _delay_us() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("sent_at")


def _sent_us() -> Column:
    return F.unix_micros("sent_at").alias("sent_us")


def _append_new_messages(messages: DataFrame, commit: Commit, table: str) -> DataFrame:
    """Deduplicate messages, then append and return those not already in the table.

    A redelivered message is an exact duplicate, so only the batch's time range needs to be scanned.
    """
    existing = commit.read(table, like=messages).filter(
        build_range_predicate(messages, "sent_us")
    )
    return commit.append(
        table, messages.distinct().join(existing, "msg_id", "left_anti")
    )


def _filter_to_time_ranges(
    messages: DataFrame, time_ranges: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the messages sent between the ``from_us`` and ``to_us`` of their key's time range."""
    time_ranges, bounds = materialize_with_metrics(
        time_ranges, start=F.min("from_us"), end=F.max("to_us")
    )
    sent_us = F.col("sent_us")
    candidates = messages.filter(sent_us.between(bounds["start"], bounds["end"]))
    return attach(candidates, time_ranges, keys).filter(
        sent_us.between(F.col("from_us"), F.col("to_us"))
    )


def _compute_time_ranges(
    messages: DataFrame, keys: list[str], margin_us: int
) -> DataFrame:
    from_us = F.min("sent_us") - margin_us
    to_us = F.max("sent_us") + margin_us
    return messages.groupBy(*keys).agg(from_us.alias("from_us"), to_us.alias("to_us"))


def keep_feed_archive(feed: DataFrame) -> StreamingJob:
    """Build the job that maintains ``feed_archive``: deduplicated messages and their delays, partitioned by day."""
    messages = feed.select(
        "msg_id",
        *RESULT_KEYS,
        "msg_type",
        "time_us",
        "sent_at",
        utc_date(F.col("sent_at")).alias("sent_date"),
        _delay_us().alias("delay_us"),
        (_delay_us() > LATE_THRESHOLD_US).alias("late"),
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_ids = _append_new_messages(
            batch.select("msg_id", *RACE_KEYS, _sent_us()), commit, "archived_ids"
        )
        new_messages = batch.distinct().join(new_ids, "msg_id", "left_semi")
        # Write one file for a low-volume day, and split a high-volume day by message ID range.
        repartitioned = repartition_for_file_io(
            new_messages, "sent_date", floor_div(F.col("msg_id"), IDS_PER_FILE)
        )
        commit.append_partitioned("feed_archive", repartitioned, ["sent_date"])

    return StreamingJob("feed_archive", messages, process_batch)


def keep_feed_activity(feed: DataFrame) -> StreamingJob:
    """Build the job that maintains ``feed_activity``: message counts and max delay per stage and 10-minute window."""
    period_keys = [*STAGE_KEYS, "period_start"]
    count_conditions = {
        "messages": F.lit(True),
        "corrections": F.col("msg_type") == "corrected",
        "withdrawals": F.col("msg_type") == WITHDRAWN,
    }
    messages = feed.select(
        "msg_id",
        *STAGE_KEYS,
        F.timestamp_micros(
            period_index(F.col("sent_at"), ACTIVITY_WINDOW_US) * ACTIVITY_WINDOW_US
        ).alias("period_start"),
        *(
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
        _delay_us().alias("max_delay_us"),
        _sent_us(),
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_messages = _append_new_messages(
            batch, commit, "feed_activity_messages"
        ).drop("msg_id", "sent_us")
        race_filter = build_race_filter(new_messages)
        existing = race_filter(commit.read("feed_activity", like=new_messages)).join(
            new_messages.select(*period_keys).distinct(), period_keys, "left_semi"
        )
        activity = (
            new_messages.unionByName(existing)
            .groupBy(*period_keys)
            .agg(
                *(F.sum(name).alias(name) for name in count_conditions),
                F.max("max_delay_us").alias("max_delay_us"),
            )
        )
        commit.upsert("feed_activity", activity, period_keys)

    return StreamingJob("feed_activity", messages, process_batch)


def timing_sessions(messages: DataFrame) -> DataFrame:
    """Sessionize each stage's deduplicated messages, splitting at gaps of more than 15 minutes.

    Such a gap cannot fall within a 15-minute period. Messages are therefore pre-aggregated by
    period, and only the periods are sorted, regardless of message volume.
    """
    period_keys = [*STAGE_KEYS, "period"]
    with_period = messages.withColumn(
        "period", period_index(F.col("sent_at"), SESSION_GAP_US)
    )
    sent_us = F.unix_micros("sent_at")
    period_bounds = with_period.groupBy(*period_keys).agg(
        F.min(sent_us).alias("from"), F.max(sent_us).alias("to")
    )
    stage_window = Window.partitionBy(*STAGE_KEYS).orderBy("period")
    session_ids = (
        period_bounds.withColumn(
            "opens", F.col("from") - F.lag("to").over(stage_window) > SESSION_GAP_US
        )
        .withColumn("session", F.count_if("opens").over(stage_window))
        .select(*period_keys, "session")
    )
    return (
        attach(with_period, session_ids, period_keys)
        .groupBy(*STAGE_KEYS, "session")
        .agg(
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
            F.count("*").alias("messages"),
            F.count_distinct("bib").alias("riders"),
        )
        .drop("session")
    )


def keep_timing_sessions(feed: DataFrame) -> StreamingJob:
    """Build the job that maintains ``timing_sessions``. A late message may extend a session or merge two.

    Only sessions within one session gap of a stage's new messages are recomputed.
    """
    first_us = F.unix_micros("first_at")
    last_us = F.unix_micros("last_at")

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_messages = _append_new_messages(batch, commit, "session_messages")
        race_filter = build_race_filter(new_messages)
        batch_ranges, lower_bound = materialize_with_metrics(
            _compute_time_ranges(new_messages, STAGE_KEYS, SESSION_GAP_US),
            us=F.min("from_us"),
        )
        affected_sessions = (
            race_filter(
                commit.read("timing_sessions", like=timing_sessions(new_messages))
            )
            .filter(
                F.col("last_at")
                >= F.timestamp_micros(F.lit(lower_bound["us"]).cast("long"))
            )
            .join(batch_ranges, STAGE_KEYS)
            .filter((first_us <= F.col("to_us")) & (last_us >= F.col("from_us")))
        )
        time_ranges = (
            batch_ranges.union(affected_sessions.select(*STAGE_KEYS, first_us, last_us))
            .groupBy(*STAGE_KEYS)
            .agg(F.min("from_us").alias("from_us"), F.max("to_us").alias("to_us"))
        )
        sessions = timing_sessions(
            _filter_to_time_ranges(
                race_filter(commit.read("session_messages")), time_ranges, STAGE_KEYS
            )
        )
        commit.replace(
            "timing_sessions",
            sessions,
            affected_sessions.select(*STAGE_KEYS, "first_at"),
        )

    return StreamingJob(
        "timing_sessions",
        feed.select("msg_id", *RESULT_KEYS, "sent_at", _sent_us()),
        process_batch,
    )


def unconfirmed_results(messages: DataFrame) -> DataFrame:
    """Return provisional messages with no jury response within 30 minutes. Expects deduplicated input.

    It is enough to check the last response in the same 30-minute period and the first in the next.
    Aggregating those two timestamps per period avoids a message-level self-join.
    """
    sent_at = F.col("sent_at")
    period_keys = [*RESULT_KEYS, "period"]
    with_period = messages.withColumn(
        "period", period_index(sent_at, CONFIRMATION_TIMEOUT_US)
    )
    responses = (
        with_period.filter(F.col("msg_type").isin(*JURY_RESPONSE_TYPES))
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .withColumn("period", F.col("period") - F.col("ahead"))
        .groupBy(*period_keys)
        .agg(
            F.max(F.when(F.col("ahead") == 0, sent_at)).alias("last_here"),
            F.min(F.when(F.col("ahead") == 1, sent_at)).alias("first_next"),
        )
    )
    due_at = F.timestamp_micros(F.unix_micros(sent_at) + CONFIRMATION_TIMEOUT_US)
    has_response = (F.col("last_here") >= sent_at) | (F.col("first_next") <= due_at)
    return (
        attach(
            with_period.filter(F.col("msg_type") == "provisional"),
            responses,
            period_keys,
            "left",
        )
        .filter(~has_response.eqNullSafe(True))
        .select("msg_id", *RESULT_KEYS, "sent_at", due_at.alias("due_at"))
    )


def keep_unconfirmed_results(feed: DataFrame) -> StreamingJob:
    """Build the job that maintains ``unconfirmed_results``. A row is overdue once its ``due_at`` has passed."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_messages = _append_new_messages(batch, commit, "jury_messages")
        # A new message can resolve those from the previous 30 minutes, or be resolved in the next 30.
        time_ranges = _compute_time_ranges(
            new_messages, RESULT_KEYS, CONFIRMATION_TIMEOUT_US
        )
        stored_messages = commit.read("jury_messages").transform(
            build_race_filter(new_messages)
        )
        messages = materialize(
            _filter_to_time_ranges(stored_messages, time_ranges, RESULT_KEYS)
        )
        affected_keys = messages.filter(
            F.col("sent_us") <= F.col("to_us") - CONFIRMATION_TIMEOUT_US
        ).select(*MESSAGE_KEYS)
        unconfirmed = unconfirmed_results(messages).join(
            affected_keys, "msg_id", "left_semi"
        )
        commit.replace("unconfirmed_results", unconfirmed, affected_keys)

    messages = feed.select("msg_id", *RESULT_KEYS, "msg_type", "sent_at", _sent_us())
    return StreamingJob("unconfirmed_results", messages, process_batch)


def keep_roster_alerts(feed: DataFrame, roster: DataFrame) -> StreamingJob:
    """Build the job that maintains ``roster_alerts``: the first message for each unregistered or unapproved bib."""
    problem = F.when(~F.col("registered"), "unregistered").when(
        ~F.col("approved").eqNullSafe(APPROVED), "not_approved"
    )

    def get_earliest_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
        first_message = F.min(F.struct(*SEND_ORDER, "stage", *extra_columns)).alias(
            "first"
        )
        return (
            messages.groupBy(*RIDER_KEYS)
            .agg(first_message)
            .select(*RIDER_KEYS, "first.*")
        )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        race_filter = build_race_filter(batch)
        columns = [*RIDER_KEYS, "problem", "msg_id", "stage", "sent_at"]
        flagged = flag_registered(
            get_earliest_messages(batch), race_filter(roster), ["approved"]
        )
        new_alerts = (
            flagged.withColumn("problem", problem)
            .dropna(subset="problem")
            .select(*columns)
        )
        existing = race_filter(commit.read("roster_alerts", like=new_alerts)).join(
            new_alerts, RIDER_KEYS, "left_semi"
        )
        alerts = get_earliest_messages(new_alerts.unionByName(existing), "problem")
        commit.upsert("roster_alerts", alerts.select(*columns), RIDER_KEYS)

    return StreamingJob("roster_alerts", feed, process_batch)
