"""Convert chat logs with tool calls into ordered, validated events in canonical JSON.

Tool results are logged on arrival, so they may be late or out of order. Each result is joined to
its call by ID, and the calls in a message are sorted so that each follows the results it depends
on. Everything uses DataFrame expressions. Linking and ordering use only IDs, text is shuffled once,
and no step collects a whole conversation into a single row or task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pleamar.functions.arrays import let
from pleamar.llm.frames import hint_shuffle_hash, join_deduplicated
from pleamar.llm.json_schema import Schema, parse_strict_json, find_violations
from pleamar.operators.ordering import number_rows
from pleamar.scratch import MaterializedBatch, materialize

_TOOL_COLUMNS = (
    "tool_call_id string, tool_calls "
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, {_TOOL_COLUMNS}"


def format_chats(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result, with ``position``, ``problems`` and ``json``.

    ``messages`` follows ``MESSAGES_SCHEMA``; the last two columns are optional for chats without
    tools. A result has the role ``tool`` and references its call through ``tool_call_id``.
    ``tools`` maps each tool name to the JSON Schema of its arguments.

    Positions are zero-based. Messages are ordered by turn (nulls last), then by content hash. A
    message's calls follow its text in dependency order, then input order, and each result directly
    follows its call. Duplicate rows are removed, and rows with a null ``conv_id`` form one
    conversation. The JSON has sorted keys, no whitespace, explicit nulls, and parsed arguments.

    Invalid events are flagged in ``problems`` rather than dropped. Calls can have ``missing_id``,
    ``duplicate_id`` (used by an earlier call), ``unanswered``, ``unknown_dependency`` (no matching
    call in this or an earlier message), ``dependency_cycle`` (these calls sort last),
    ``unknown_tool``, ``malformed_arguments`` (kept as a string) and any schema violations. Results
    can have ``orphan_result`` or ``duplicate_result``, in which case they keep their logged order.
    Empty and long texts are preserved, extra columns are ignored, and empty input returns an empty
    DataFrame.
    """
    for field in StructType.fromDDL(_TOOL_COLUMNS):
        if field.name not in messages.columns:
            messages = messages.withColumn(field.name, lit(None).cast(field.dataType))
    events = _explode_events(messages)
    event_metadata = materialize(
        events.drop("turn", "role", "content").distinct(), "chat-outline"
    )
    ordered_events = _with_positions(
        materialize(_link_calls_and_results(event_metadata), "chat-links").rows
    )
    is_call = col("kind") == "call"
    enriched_events = join_deduplicated(
        ordered_events, events.select("event", "turn", "role", "content"), "event"
    )
    enriched_events = enriched_events.withColumn(
        "arguments", when(is_call, parse_strict_json(col("content")))
    )
    argument_errors = when(is_call, _validate_arguments(tools)).otherwise(array())
    return enriched_events.select(
        "event.conv_id",
        "position",
        "kind",
        "turn",
        "call_id",
        concat("problems", argument_errors).alias("problems"),
        _to_canonical_json().alias("json"),
    )


def topological_sort_calls(calls: Column) -> Column:
    """Sort a message's call indexes with Kahn's algorithm, omitting calls blocked by a cycle.

    Each iteration appends, in input order, the calls with no pending dependency in the message.
    """
    indexes = transform(calls, lambda _, index: index)

    def find_ready_calls(pending: Column) -> Column:
        def is_ready(index: Column, pending_ids: Column) -> Column:
            return ~arrays_overlap(calls[index]["depends_on"], pending_ids).eqNullSafe(
                True
            )

        ids = transform(pending, lambda index: calls[index]["id"])
        return let(
            ids,
            lambda pending_ids: F.filter(pending, lambda i: is_ready(i, pending_ids)),
        )

    def append_ready_calls(acc: Column, _: Column) -> Column:
        return concat(acc, let(array_except(indexes, acc), find_ready_calls))

    return aggregate(indexes, array().cast("array<int>"), append_ready_calls)


def _explode_events(messages: DataFrame) -> DataFrame:
    """Explode each message into one row for its text or result and one row per tool call.

    ``event`` is a composite key (conversation, message, step) that sorts in log order.
    """
    message_json = to_json(struct("turn", "role", "text", "tool_call_id", "tool_calls"))
    message_key = struct(
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        xxhash64(message_json).alias("digest"),
    )
    df = messages.select(
        *("conv_id", "turn", "role", "text", "tool_call_id"),
        coalesce(array_compact("tool_calls"), array()).alias("calls"),
        message_key.alias("message"),
    )
    df = df.withColumn("sorted", topological_sort_calls(col("calls")))
    # Index -1 represents the message itself and is dropped if the message contains only calls.
    steps_expr = "array_union(concat(array(-1), sorted), transform(calls, (call, index) -> index))"
    df = df.selectExpr("*", f"posexplode({steps_expr}) AS (step, index)")
    df = df.filter("index >= 0 OR size(calls) = 0 OR text != '' OR role = 'tool'")
    return df.withColumn("call", get("calls", "index")).selectExpr(
        "struct(conv_id, message, step) AS event",
        "turn",
        "role",
        "CASE WHEN index >= 0 THEN 'call' WHEN role = 'tool' THEN 'result' "
        "ELSE 'message' END AS kind",
        "CASE WHEN index >= 0 THEN call.id WHEN role = 'tool' THEN tool_call_id END AS call_id",
        "IF(index >= 0, call.arguments, text) AS content",
        "call.name AS tool",
        "call.depends_on",
        "step > size(sorted) AS in_cycle",
    )


def _link_calls_and_results(event_metadata: MaterializedBatch) -> DataFrame:
    """Join results to calls, adding a sort key (``place``), ``tool`` and linking ``problems``."""
    events = event_metadata.rows.selectExpr(
        "*", "struct(event.conv_id, call_id AS id) AS link"
    )
    events_with_id = events.filter("call_id IS NOT NULL")
    links = events_with_id.groupBy("link").agg(
        expr("min(IF(kind = 'call', struct(event, tool), NULL)) AS first_call"),
        expr("min(IF(kind = 'result', event, NULL)) AS first_result"),
    )
    links = hint_shuffle_hash(materialize(links, "call-identifiers"), row_bytes=400)

    dependencies = events.select("event", explode("depends_on").alias("id"))
    dependencies = dependencies.select(
        "event", struct("event.conv_id", "id").alias("link")
    )
    is_resolved = col("first_call.event.message") <= col("event.message")
    unresolved = dependencies.join(links, "link", "left").filter(
        ~is_resolved.eqNullSafe(True)
    )
    unresolved = unresolved.select("event", lit(True).alias("is_unmet")).distinct()

    joined = events_with_id.join(links, "link", "left")
    joined = joined.unionByName(
        events.filter("call_id IS NULL"), allowMissingColumns=True
    )
    is_matched_result = (
        "kind = 'result' AND first_call IS NOT NULL AND event = first_result"
    )
    problem_conditions = {
        "missing_id": "kind = 'call' AND call_id IS NULL",
        "duplicate_id": "kind = 'call' AND event != first_call.event",
        "unanswered": "event = first_call.event AND first_result IS NULL",
        "unknown_dependency": "is_unmet",
        "dependency_cycle": "in_cycle",
        "orphan_result": "kind = 'result' AND first_call IS NULL",
        "duplicate_result": "kind = 'result' AND event != first_result",
    }
    problem_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in problem_conditions.items()
    )
    return joined.join(unresolved, "event", "left").selectExpr(
        "event",
        "kind",
        "call_id",
        f"IF({is_matched_result}, first_call.event, event) AS place",
        "IF(kind = 'result', first_call.tool, tool) AS tool",
        f"array_compact(array({problem_exprs})) AS problems",
    )


def _with_positions(events: DataFrame) -> DataFrame:
    """Add per-conversation positions with a range sort, splitting large chats across tasks."""
    numbered = number_rows(events, "place", "kind").withColumn(
        "chat", struct("event.conv_id")
    )
    chat_offsets = numbered.groupBy("chat").agg(F.min("row_no").alias("first_row_no"))
    joined = numbered.join(materialize(chat_offsets, "chat-starts").rows, "chat")
    return joined.withColumn("position", col("row_no") - col("first_row_no"))


def _validate_arguments(tools: Mapping[str, Schema]) -> Column:
    arguments = col("arguments")
    checks = [
        when(col("tool") == name, find_violations(arguments, schema))
        for name, schema in tools.items()
    ]
    parse_errors = array_compact(array(when(arguments.isNull(), "malformed_arguments")))
    return concat(coalesce(*checks, lit(["unknown_tool"])), parse_errors)


def _to_canonical_json() -> Column:
    def serialize(**fields: Column) -> Column:
        sorted_fields = [fields[name].alias(name) for name in sorted(fields)]
        return to_json(struct(*sorted_fields), {"ignoreNullFields": "false"})

    content, kind = col("content"), col("kind")
    common_fields = {"role": col("role"), "type": kind}
    tool_fields = {"id": col("call_id"), "name": col("tool"), **common_fields}
    arguments = coalesce("arguments", content.cast("variant"))
    return (
        when(kind == "call", serialize(arguments=arguments, **tool_fields))
        .when(kind == "result", serialize(content=content, **tool_fields))
        .otherwise(serialize(content=content, **common_fields))
    )
