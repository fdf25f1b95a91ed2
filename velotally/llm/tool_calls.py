"""Convert chat logs with tool calls to canonical JSON records.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. A message may also have
``tool_calls``, each with an ``id``, the tool's ``name``, its ``arguments`` as JSON text and the ids
that it ``depends_on``. A message with the role ``tool`` is the result of the call ``tool_call_id``.

Results are often logged out of order or duplicated. They are hash-joined to their calls and placed
directly after them. The calls in a message are sorted into topological levels (the ``wave`` column).
Each level becomes a separate message, so every call follows the results that it depends on.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.expressions import let
from velotally.llm.json_schema import parse_json_strict, find_schema_violations
from velotally.operators.joins import materialize_lookup
from velotally.operators.ordered import add_materialized_row_numbers
from velotally.sources.scratch import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TURNS_PER_RECORD = 1024


def format_conversations(
    messages: DataFrame, tools: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Link, order, validate and serialise a log, given ``tools`` as ``(name, schema)``.

    Returns ``conv_id``, a 1-based ``part``, ``n_parts``, ``first_turn``, ``n_messages``, ``n_calls``,
    the sorted ``problems`` and compact ``json`` with sorted keys. Validation errors are reported in
    ``problems`` and never cause data to be dropped:

    * ``unanswered_call``, ``orphan_result``: no matching result or call. Null ids never match;
    * ``duplicate_call``, ``duplicate_result``: a later occurrence of an id, which is left in place;
    * ``unknown_dependency``: depends on a call that is not in the conversation;
    * ``late_dependency``: depends on a call first made in a later message. Messages are not reordered;
    * ``dependency_cycle``: calls in or downstream of a cycle, which form the last level;
    * ``unknown_tool``, ``malformed_arguments`` (kept as a string) and ``invalid_arguments``;
    * ``unsupported_keyword``, ``malformed_schema``: where arguments could not be validated.

    Conversations are split into records of ``turns_per_record`` input messages, regardless of turn
    numbers, to bound memory per task. Results stay with their calls and do not count to the limit.
    Identical rows are deduplicated. Ties on ``turn`` are broken by a hash, and null turns sort first.
    Rows with a null ``conv_id`` form one conversation. Null text defaults to empty, a null role to
    ``unknown`` and null arguments to ``{}``. Text is never truncated, extra columns are ignored
    regardless of their names, and an empty log produces no records.
    """
    normalized = _normalize_messages(messages)
    is_result = F.col("role") == "tool"
    message_levels = normalized.filter(~is_result).select(
        "*",
        F.posexplode_outer(_compute_topological_levels(F.col("tool_calls"))).alias(
            "wave", "calls"
        ),
    )
    calls = message_levels.select(
        "conv_id", "at", "wave", F.posexplode("calls").alias("index", "call")
    )
    results = normalized.filter(is_result)
    links = materialize(_link_calls_to_results(calls, results)).hint("shuffle_hash")
    result_entries = _build_result_entries(results, links)
    message_keys = normalized.filter(~is_result).select("conv_id", "at")
    turns = message_keys.union(result_entries.select("conv_id", "entry.at")).distinct()
    entries = (
        _build_message_entries(message_levels),
        result_entries,
        _validate_calls(calls, links, tools),
        _validate_dependencies(calls, links),
    )
    return _assemble_records(reduce(DataFrame.union, entries), turns, turns_per_record)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the log columns, fill defaults and add ``at``, the sort key within a conversation."""

    def optional_column(name: str, data_type: str) -> Column:
        value = F.col(name) if name in messages.columns else F.lit(None)
        return value.cast(data_type).alias(name)

    normalized = messages.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        optional_column("tool_calls", TOOL_CALLS_TYPE),
        optional_column("tool_call_id", "string"),
    )
    tiebreaker = F.xxhash64("role", "text", F.to_json("tool_calls"), "tool_call_id")
    return normalized.withColumn("at", F.struct("turn", tiebreaker.alias("tie")))


def _compute_topological_levels(tool_calls: Column) -> Column:
    """Group calls into levels with Kahn's algorithm, taking all unblocked calls at each step."""

    def add_next_level(state: Column, _: Column) -> Column:
        def split_ready_calls(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.coalesce(
                    F.arrays_overlap(call["depends_on"], waiting_ids), F.lit(False)
                )

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            levels = F.array_append(state["waves"], ready)
            waiting = F.filter(state["waiting"], is_blocked)
            return F.struct(levels.alias("waves"), waiting.alias("waiting"))

        no_progress = F.array_size(F.try_element_at(state["waves"], F.lit(-1))) == 0
        return F.when(no_progress, state).otherwise(
            let(state["waiting"]["id"], split_ready_calls)
        )

    def finalize_levels(state: Column) -> Column:
        cyclic_calls = F.transform(
            state["waiting"], lambda call: call.withField("cyclic", F.lit(True))
        )
        return F.filter(
            F.array_append(state["waves"], cyclic_calls),
            lambda level: F.size(level) > 0,
        )

    calls = F.transform(
        F.array_compact(tool_calls), lambda call: call.withField("cyclic", F.lit(False))
    )
    initial_state = F.struct(
        F.array_repeat(calls, 0).alias("waves"), calls.alias("waiting")
    )
    return F.aggregate(calls, initial_state, add_next_level, finalize_levels)


def _call_join_key(call_id: Column) -> Column:
    return F.struct("conv_id", call_id.alias("id"))


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Locate the first call (``asked``) and result (``answered``) per conversation and call id."""
    first_calls = (
        calls.filter(F.col("call.id").isNotNull())
        .groupBy(_call_join_key(F.col("call.id")).alias("link"))
        .agg(F.min(F.struct("at", "wave", "index", "call.name")).alias("asked"))
    )
    first_results = results.groupBy(
        _call_join_key(F.col("tool_call_id")).alias("link")
    ).agg(F.min("at").alias("answered"))
    return first_calls.join(first_results.hint("shuffle_hash"), "link", "left")


def _to_entries(
    df: DataFrame,
    sort_key: Column,
    level: Column | int = 0,
    step: Column | int = 0,
    message: Column | None = None,
    n_calls: Column | int = 0,
    problems: Column | None = None,
) -> DataFrame:
    """Project rows to the common entry schema, which holds a message, validation errors, or both."""
    entry = F.struct(
        sort_key.alias("at"),
        F.coalesce(F.lit(level), F.lit(0)).alias("wave"),
        F.coalesce(F.lit(step), F.lit(0)).alias("step"),
        F.lit(message).cast("string").alias("message"),
        F.coalesce(F.lit(n_calls), F.lit(0)).alias("n_calls"),
        F.coalesce(F.lit(problems).cast("array<string>"), F.array()).alias("problems"),
    )
    return df.select("conv_id", entry.alias("entry"))


def _collect_errors(call_id: Column, **conditions: Column) -> Column:
    errors = (
        F.when(condition, F.concat_ws(" ", F.lit(name), call_id))
        for name, condition in conditions.items()
    )
    return F.array_compact(F.array(*errors))


def _parse_arguments(call: Column) -> Column:
    return parse_json_strict(F.coalesce(call["arguments"], F.lit("{}")))


def _build_message_entries(message_levels: DataFrame) -> DataFrame:
    def format_call(call: Column) -> Column:
        arguments = F.coalesce(
            _parse_arguments(call), call["arguments"].cast("variant")
        )
        return F.struct(
            arguments.alias("arguments"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    message = F.struct(
        F.when(F.col("wave") > 0, "").otherwise(F.col("text")).alias("content"),
        "role",
        F.transform("calls", format_call).alias("tool_calls"),
    )
    return _to_entries(
        message_levels,
        F.col("at"),
        F.col("wave"),
        message=_to_json(message),
        n_calls=F.array_size("calls"),
    )


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    call_id = F.col("tool_call_id")
    matched_call = F.when(F.col("answered") == F.col("at"), F.col("asked"))
    message = F.struct(
        F.col("text").alias("content"), "asked.name", "role", "tool_call_id"
    )
    return _to_entries(
        results.join(links, _call_join_key(call_id) == F.col("link"), "left"),
        F.coalesce(matched_call["at"], F.col("at")),
        matched_call["wave"],
        matched_call["index"] + 1,
        _to_json(message),
        problems=_collect_errors(
            call_id,
            orphan_result=F.col("asked").isNull(),
            duplicate_result=F.col("answered") != F.col("at"),
        ),
    )


def _validate_calls(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """Return call errors, using each tool's last schema in sort order. Null schemas allow anything."""
    schemas = tools.groupBy(F.col("name").alias("tool")).agg(
        F.max("schema").alias("schema")
    )
    call_id = F.col("call.id")
    arguments = F.col("arguments")
    is_duplicate = F.struct("at", "wave", "index", "call.name") != F.col("asked")
    call_errors = _collect_errors(
        call_id,
        unanswered_call=F.col("answered").isNull(),
        duplicate_call=is_duplicate,
        dependency_cycle=F.col("call.cyclic"),
        unknown_tool=F.col("tool").isNull(),
        malformed_arguments=arguments.isNull(),
    )

    def format_violation(violation: Column) -> Column:
        argument_error = F.concat_ws(
            " ", F.lit("invalid_arguments"), call_id, violation
        )
        error_type, location = (F.split(violation, " ", 2)[index] for index in (0, 1))
        schema_error = F.concat_ws(" ", error_type, call_id, location)
        return F.when(violation.startswith("$"), argument_error).otherwise(schema_error)

    violations = F.when(
        arguments.isNotNull(), find_schema_violations(arguments, F.col("schema"))
    )
    violation_errors = F.transform(violations, format_violation)
    problems = (
        calls.join(links, _call_join_key(call_id) == F.col("link"), "left")
        .join(materialize_lookup(schemas), F.col("call.name") == F.col("tool"), "left")
        .withColumn("arguments", F.to_json(_parse_arguments(F.col("call"))))
        .withColumn(
            "problem",
            F.explode(F.concat(call_errors, F.coalesce(violation_errors, F.array()))),
        )
    )
    return _to_entries(problems, F.col("at"), problems=F.array("problem"))


def _validate_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    unmet_dependencies = (
        calls.withColumn("needed", F.explode(F.array_compact("call.depends_on")))
        .join(links, _call_join_key(F.col("needed")) == F.col("link"), "left")
        .filter(F.col("asked").isNull() | (F.col("asked.at") > F.col("at")))
    )
    error_type = F.when(F.col("asked").isNull(), "unknown_dependency").otherwise(
        "late_dependency"
    )
    problem = F.concat_ws(" ", error_type, "call.id", "needed")
    return _to_entries(unmet_dependencies, F.col("at"), problems=F.array(problem))


def _assemble_records(
    entries: DataFrame, turns: DataFrame, turns_per_record: int
) -> DataFrame:
    """Aggregate entries into records. ``turns`` has one row per ``(conv_id, at)`` in ``entries``."""
    parts = add_materialized_row_numbers(turns, ["conv_id"], ["at"]).select(
        F.struct("conv_id", "at").alias("turn"),
        F.floor((F.col("pos") - 1) / turns_per_record).alias("part"),
    )
    overflow_turns = materialize_lookup(parts.filter(F.col("part") > 0))
    grouped_entries = (
        entries.join(
            overflow_turns, F.struct("conv_id", "entry.at") == F.col("turn"), "left"
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    )
    last_parts = overflow_turns.groupBy(F.struct("turn.conv_id").alias("cut")).agg(
        F.max("part").alias("last")
    )
    messages = F.array_compact("entries.message")
    return grouped_entries.join(
        materialize_lookup(last_parts), F.struct("conv_id") == F.col("cut"), "left"
    ).select(
        "conv_id",
        (F.coalesce("part", F.lit(0)) + 1).alias("part"),
        (F.coalesce("last", F.lit(0)) + 1).alias("n_parts"),
        F.get("entries", 0)["at"]["turn"].alias("first_turn"),
        F.size(messages).alias("n_messages"),
        F.aggregate("entries.n_calls", F.lit(0), lambda acc, x: acc + x).alias(
            "n_calls"
        ),
        F.sort_array(F.array_distinct(F.flatten("entries.problems"))).alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join(messages, ","), F.lit("]}")
        ).alias("json"),
    )


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})
