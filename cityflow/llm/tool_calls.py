"""Convert chat logs with tool use into ordered, validated, canonical JSON events.

Calls and results are hash-joined on conversation id and call id. Each message's calls are sorted
topologically, so a call follows the results it depends on. No step collects a whole conversation,
so conversations can be any length. Plain messages are never shuffled, and call arguments are not
shuffled as long as few calls are invalid.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from cityflow.functions.binding import bind
from cityflow.functions.documents import is_json_document
from cityflow.llm.columns import case_when, is_full_match
from cityflow.llm.json_schema import violations
from cityflow.operators.relational import union_all
from cityflow.operators.skew import join_lookup, salted_join
from cityflow.sources.scratch import materialize

# Matches a reference to another call's result in canonical JSON arguments.
_REFERENCE_PATTERN = r'\{"\$ref":"([^"\\]*)"\}'
_CALL_KEY = ["conv_id", "call_id"]
_COLUMNS = ("conv_id", "turn", "step", "type", "call_id", "tool", "problems", "json")


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per message, tool call and tool result, with its canonical ``json``.

    Sorting a ``conv_id``'s rows by ``turn``, ``step`` and ``json`` gives its transcript. Each
    result is assigned its call's turn. An argument ``{"$ref": "<call id>"}`` references the result
    of another call in the same message or an earlier turn, and orders the call after that result.
    Canonical JSON is compact and has sorted keys. Arguments and results that are not a single JSON
    object or array are kept as text.

    No rows are dropped or deduplicated. ``problems`` lists each event's validation errors:

    - Calls: ``missing_id``, ``duplicate_id``, ``no_result``, ``unknown_tool``,
      ``malformed_arguments``, schema violations like ``$.city: required``, ``unknown_reference``,
      or ``circular_reference`` (the call depends on a cycle and is ordered last in its turn).
    - Results: ``duplicate_result``, ``before_call``, or ``no_call`` (the result keeps its turn).

    Null conversation ids are treated as one conversation, and null call ids never match. A message
    with calls and null or empty text produces no message row. Other columns are ignored.

    Args:
        messages: rows with ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of
            ``id``, ``name`` and JSON string ``arguments``) and, for results, ``tool_call_id``.
        tool_schemas: the JSON Schema of each tool's arguments, keyed by tool name.
    """
    messages = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    is_result = expr("tool_call_id IS NOT NULL OR role <=> 'tool'")
    has_only_calls = expr(
        "coalesce(array_size(tool_calls) > 0 AND coalesce(text, '') = '', false)"
    )
    plain_messages = messages.filter(~is_result & ~has_only_calls).withColumns(
        {
            "step": lit(0).cast("bigint"),
            "type": lit("message"),
            "problems": array().cast("array<string>"),
            "json": _to_canonical_json(
                type=lit("message"), role=col("role"), content=col("text")
            ),
        }
    )
    results = messages.filter(is_result).selectExpr(
        "conv_id", "turn", "'tool_result' AS type", "tool_call_id AS call_id", "text"
    )
    events = union_all([_extract_calls(messages, tool_schemas), results])
    events = materialize(events.withColumn("number", monotonically_increasing_id()))
    return union_all(
        [plain_messages, _finalize_events(_link_results_to_calls(events))]
    ).select(*_COLUMNS)


def _to_canonical_json(**fields: Column) -> Column:
    sorted_fields = (fields[name].alias(name) for name in sorted(fields))
    return to_json(struct(*sorted_fields), {"ignoreNullFields": "false"})


def _try_parse_json(text_column: str) -> Column:
    return when(is_json_document(text_column), try_parse_json(text_column))


def _serialize_tool_event(tool: Column, body_field: str, parsed: Column) -> Column:
    """Serialize a call or result to JSON, using the raw ``text`` as the body if parsing failed."""

    def serialize(body: Column) -> Column:
        return _to_canonical_json(
            type=col("type"), id=col("call_id"), name=tool, **{body_field: body}
        )

    return when(parsed.isNotNull(), serialize(parsed)).otherwise(serialize(col("text")))


def _with_references(call: Column) -> Column:
    """Add a ``references`` field with the call ids referenced in the call's arguments."""
    arguments = call["arguments"]
    # Only parse arguments that contain "$ref" or a Unicode escape that could encode it.
    arguments_to_parse = when(
        arguments.contains("$ref") | arguments.contains("\\u"), arguments
    )
    canonical = coalesce(to_json(try_parse_json(arguments_to_parse)), lit(""))
    references = array_distinct(regexp_extract_all(canonical, lit(_REFERENCE_PATTERN)))
    call_fields = (call[name].alias(name) for name in ("id", "name", "arguments"))
    return struct(*call_fields, references.alias("references"))


def _dependency_levels(calls: Column) -> Column:
    """Compute each call's topological level within its message using Kahn's algorithm.

    The level is null for calls that depend on a cycle.
    """

    def find_dependencies(ids: Column, call: Column) -> Column:
        positions = transform(call["references"], lambda ref: array_position(ids, ref))
        return F.filter(positions, lambda pos: pos > 0)

    def assign_levels(dependencies: Column) -> Column:
        def assign_next_level(levels: Column, level: Column) -> Column:
            def assign_if_ready(
                call_level: Column, call_dependencies: Column
            ) -> Column:
                is_ready = forall(
                    call_dependencies, lambda pos: levels[pos - 1].isNotNull()
                )
                return coalesce(call_level, when(is_ready, level))

            made_progress = coalesce(array_max(levels), lit(-1)) == level - 1
            return when(
                made_progress, zip_with(levels, dependencies, assign_if_ready)
            ).otherwise(levels)

        initial_levels = array_repeat(lit(None).cast("int"), size(calls))
        return aggregate(
            sequence(lit(0), size(calls) - 1), initial_levels, assign_next_level
        )

    dependencies = bind(
        calls["id"],
        lambda ids: transform(calls, lambda call: find_dependencies(ids, call)),
    )
    return bind(dependencies, assign_levels)


def _extract_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Explode messages into one row per call, with the fields derivable from its message alone."""
    tool_calls = col("tool_calls")
    num_calls = size("tool_calls").cast("bigint")

    def build_call_struct(call: Column, level: Column) -> Column:
        external_references = array_except(call["references"], tool_calls["id"])
        return struct(
            call["id"].alias("call_id"),
            call["name"].alias("tool"),
            call["arguments"].alias("text"),
            external_references.alias("references"),
            level.alias("level"),
        )

    calls = posexplode(
        zip_with(tool_calls, _dependency_levels(tool_calls), build_call_struct)
    ).alias("index", "call")
    call_messages = messages.filter(num_calls > 0)
    call_messages = call_messages.withColumn(
        "tool_calls", transform(tool_calls, _with_references)
    )
    calls = call_messages.select(
        "conv_id", "turn", num_calls.alias("size"), calls
    ).select("*", "call.*")
    calls = calls.withColumns(
        {"type": lit("tool_call"), "arguments": _try_parse_json("text")}
    )

    def is_reference(value: Column) -> Column:
        return is_full_match(to_json(value), _REFERENCE_PATTERN)

    arguments = col("arguments")
    tool = col("tool")
    error_cases = [
        (tool.isNull() | ~tool.isin(*tool_schemas), lit(["unknown_tool"])),
        (arguments.isNull(), lit(["malformed_arguments"])),
        *(
            (tool == name, violations(arguments, schema, is_reference))
            for name, schema in tool_schemas.items()
        ),
    ]
    # Each level reserves one step per call in the message, followed by one per result.
    step = expr("1 + 2 * size * coalesce(level, size) + index")
    return calls.select(
        *("conv_id", "turn", "type", "call_id", "tool", "references", "level"),
        _serialize_tool_event(tool, "arguments", arguments).alias("json"),
        case_when(error_cases).alias("faults"),
        step.alias("step"),
        (step + col("size")).alias("result_step"),
    )


def _link_results_to_calls(events: DataFrame) -> DataFrame:
    """Join each result to the event counts and first call for its id, and flag invalid calls.

    Valid calls need nothing from the join, so it uses only call ids and leaves out their payloads.
    """
    is_call = col("type") == "tool_call"
    call_stats = events.filter("call_id IS NOT NULL").groupBy(*_CALL_KEY)
    call_stats = call_stats.agg(
        count_if(is_call).alias("calls"),
        count_if(~is_call).alias("results"),
        F.min(when(is_call, struct("turn", "result_step", "tool"))).alias("call"),
    )
    call_stats = materialize(call_stats)

    def join_call_stats(df: DataFrame) -> DataFrame:
        return salted_join(
            df, call_stats, _CALL_KEY, ["number"], "left", strategy="shuffle_hash"
        )

    calls = events.filter(is_call)
    references = calls.select(
        "number", "conv_id", "turn", explode("references").alias("call_id")
    )
    dangling_references = join_call_stats(references).filter(
        "(call.turn < turn) IS NOT TRUE"
    )
    dangling_references = dangling_references.select(
        "number", lit(True).alias("dangling")
    )
    invalid_keys = call_stats.filter("calls > 1 OR results = 0").drop("call")
    unpaired_calls = join_lookup(
        calls.select("number", *_CALL_KEY), invalid_keys, _CALL_KEY, ["number"]
    )
    flags = (F.max(name).alias(name) for name in ("dangling", "calls", "results"))
    invalid_calls = materialize(
        union_all([dangling_references, unpaired_calls]).groupBy("number").agg(*flags)
    )
    calls = join_lookup(calls, invalid_calls, ["number"], ["number"], "left")
    return union_all([calls, join_call_stats(events.filter(~is_call))])


def _finalize_events(events: DataFrame) -> DataFrame:
    """Set each linked event's final turn, step and problems, and serialize results to JSON."""
    is_call = col("type") == "tool_call"
    is_result = col("type") == "tool_result"
    conditions = {
        "missing_id": is_call & col("call_id").isNull(),
        "duplicate_id": is_call & (col("calls") > 1),
        "no_result": is_call & (col("results") == 0),
        "unknown_reference": col("dangling"),
        "circular_reference": is_call & col("level").isNull(),
        "no_call": is_result & col("call").isNull(),
        "duplicate_result": is_result & (col("results") > 1),
        "before_call": is_result & (col("turn") < col("call.turn")),
    }
    problems = array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
    is_matched_result = is_result & col("call").isNotNull()
    tool = when(is_call, col("tool")).otherwise(col("call.tool"))
    result_json = bind(
        _try_parse_json("text"),
        lambda parsed: _serialize_tool_event(tool, "content", parsed),
    )
    return events.withColumns(
        {
            "turn": when(is_matched_result, col("call.turn")).otherwise(col("turn")),
            "step": coalesce("step", "call.result_step", lit(0)),
            "tool": tool,
            "problems": concat(problems, coalesce("faults", array())),
            "json": coalesce("json", result_json),
        }
    )
