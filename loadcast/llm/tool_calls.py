"""Formatting logged conversations with tool use as training data, with built-in functions only.

The log has a row per message: ``conv_id``, ``turn``, ``role``, ``text``, the ``tool_calls`` that it makes and, for a
result, the ``tool_call_id`` that it answers. A call has an ``id``, the ``name`` of its tool, its ``arguments`` as JSON
text, and the ids of the calls that it ``depends_on``.

A message's JSON depends on no other message, so it is made in the scan. Only ids take part in the join. What that finds
meets the messages in the shuffle that numbers them, which is the only one that an ordinary conversation's text takes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_prepend,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    first,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from loadcast.functions.evaluation import evaluate_once
from loadcast.llm.json_schema import Schema, find_violations
from loadcast.operators.groups import Groups
from loadcast.operators.joins import join_dimension
from loadcast.sinks.scratch import materialize

CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
ROLES = ("system", "user", "assistant", "tool")

_CALL_KEY = ["conversation", "id"]
_MESSAGE_KEY = ["conversation", "moment"]
_SORT_LAST = 2**63 - 1

# A message's calls are its steps from 0 on. This step is the message itself.
_OWN_STEP = -1


def format_conversations(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Each distinct message with its ``position`` from 0, its canonical JSON as ``message``, and its ``problems``.

    The order is topological: messages follow their turns, the calls of one message follow those that they depend on,
    and results follow that message in the order of their calls, wherever they were logged. The JSON has sorted keys
    at every depth and no spaces; it holds arguments as an object, or as a string if they aren't JSON. A conversation
    stays a row per message, so none is too long. ``tools`` gives the schema of each tool's arguments.

    Nothing is dropped but repeats of a message within its turn. Null turns come last, the messages of one turn are
    told apart and ordered by a hash, null ``conv_id`` values form one conversation, and a null text is an empty one.
    Of calls or results with one id the first counts. Problems are named alone, or after their call's id:

    - ``missing_turn``, ``unknown_role``
    - ``orphan_result``, ``duplicate_result``
    - ``missing_id``, ``duplicate_call``, ``unanswered``, ``unknown_tool``, ``malformed_arguments``
    - ``unknown_dependency``, and ``cyclic_dependency`` if a call needs itself, one on a cycle, or a later message
    - the path and keyword of each rule of the schema that the arguments break
    """
    rows = materialize(
        _serialise_messages(_with_ordered_calls(_normalize_messages(messages)), tools)
    )
    texts = rows.select(*_MESSAGE_KEY, "turn", "role", "message")
    parts = texts.unionByName(
        _validate_call_references(_extract_call_references(rows)),
        allowMissingColumns=True,
    )
    conversations = Groups.measure(rows, ["conversation"])
    numbered = conversations.numbered(
        conversations.merged(parts, _merge_message_rows),
        ["order"],
        "position",
        "n_messages",
    )
    return numbered.select(
        "conversation.conv_id",
        "position",
        "n_messages",
        "turn",
        "role",
        "message",
        "problems",
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """With a ``conversation`` that is never null, and with the columns of tool use even if the log has none."""

    def call_of(given: Column) -> Column:
        return _struct(
            **{
                field: given[field]
                for field in ("id", "name", "arguments", "depends_on")
            }
        )

    calls = (
        transform("tool_calls", call_of)
        if "tool_calls" in messages.columns
        else lit(None)
    )
    answered = col("tool_call_id") if "tool_call_id" in messages.columns else lit(None)
    return messages.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        "role",
        "text",
        calls.cast(CALLS_TYPE).alias("tool_calls"),
        answered.cast("string").alias("id"),
    )


def _with_ordered_calls(rows: DataFrame) -> DataFrame:
    """Add the ``calls`` as scheduled and then those that are stuck, each with its arguments ``parsed``."""

    def read(number: Column, step: Column) -> Column:
        call = get("tool_calls", number)
        return _struct(
            id=call["id"],
            name=call["name"],
            arguments=call["arguments"],
            parsed=try_parse_json(call["arguments"]),
            needs=sort_array(
                array_distinct(array_compact(coalesce(call["depends_on"], array())))
            ),
            is_stuck=step >= size("schedule"),
        )

    numbers = array_union("schedule", transform("tool_calls", lambda _, number: number))
    return rows.withColumn(
        "schedule", evaluate_once(_topological_call_order())
    ).withColumn("calls", evaluate_once(transform(numbers, read)))


def _topological_call_order() -> Column:
    """The numbers of a message's calls by Kahn's algorithm: round after round, those that wait for no other.

    Calls on or behind a cycle are never ready and are left out.
    """
    numbered = transform(
        "tool_calls",
        lambda call, number: call.dropFields("arguments").withField("number", number),
    )

    def release(state: Column, _: Column) -> Column:
        def waits(call: Column) -> Column:
            return arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        ready = F.filter(state["waiting"], lambda call: ~waits(call))["number"]
        waiting = F.filter(state["waiting"], waits)
        return struct(
            concat(state["done"], ready).alias("done"), waiting.alias("waiting")
        )

    start = struct(array().cast("array<int>").alias("done"), numbered.alias("waiting"))
    return aggregate("tool_calls", start, release, lambda state: state["done"])


def _serialise_messages(rows: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Each row's JSON ``message``, the ``moment`` that orders and identifies it, and what linking needs to know."""

    def entry(call: Column) -> Column:
        return _struct(
            arguments=coalesce(call["parsed"], call["arguments"].cast("variant")),
            depends_on=when(size(call["needs"]) > 0, call["needs"]),
            id=call["id"],
            name=call["name"],
        )

    def outline(call: Column) -> Column:
        faults = when(call["parsed"].isNull(), lit(["malformed_arguments"]))
        for name, schema in tools.items():
            faults = faults.when(
                call["name"] == name, find_violations(call["parsed"], schema)
            )
        return _struct(
            id=call["id"],
            is_stuck=call["is_stuck"],
            faults=faults.otherwise(lit(["unknown_tool"])),
            needs_elsewhere=array_except(call["needs"], "calls.id"),
        )

    fields = _struct(
        content=coalesce("text", lit("")),
        role=col("role"),
        tool_call_id=col("id"),
        tool_calls=transform("calls", entry),
    )
    message = to_json(fields, {"ignoreNullFields": "true"}).alias("message")
    written = rows.select(
        "conversation",
        "turn",
        "role",
        "id",
        message,
        transform("calls", outline).alias("calls"),
    )
    moment = _struct(
        turn=coalesce("turn", lit(_SORT_LAST)), content=xxhash64("turn", "message")
    )
    return written.withColumn("moment", moment)


def _extract_call_references(rows: DataFrame) -> DataFrame:
    """A row for each ``use`` of an id: by its call, by a call of another message that needs it, or by a result."""
    calls = rows.select(*_MESSAGE_KEY, posexplode("calls").alias("step", "call"))
    ids = array_prepend("call.needs_elsewhere", col("call.id"))
    added = {
        "use": when(col("number") == 0, "call").otherwise("need"),
        "call": col("call").dropFields("needs_elsewhere"),
    }
    by_calls = (
        calls.select("*", posexplode(ids).alias("number", "id"))
        .withColumns(added)
        .drop("number")
    )
    results = rows.filter((col("role") == "tool") | col("id").isNotNull())
    by_results = results.select(
        *_MESSAGE_KEY, "id", lit(_OWN_STEP).alias("step"), lit("result").alias("use")
    )
    return by_calls.unionByName(by_results, allowMissingColumns=True)


def _validate_call_references(mentions: DataFrame) -> DataFrame:
    """For a message, a row per ``problem``, and the place of the call that it ``answers``."""
    is_call, is_need, is_result = (
        col("use") == use for use in ("call", "need", "result")
    )
    moment = col("moment")
    first_call = col("first_call")
    first_result = col("first_result")
    place = struct("moment", "step")
    # One row per id, so that it is a safe side to hash however often an id is repeated.
    links = (
        mentions.filter(col("id").isNotNull() & ~is_need)
        .groupBy(*_CALL_KEY)
        .agg(
            F.min(when(is_call, place)).alias("first_call"),
            F.min(when(is_result, moment)).alias("first_result"),
        )
    )
    found = _label_conditions(
        orphan_result=is_result & first_call.isNull(),
        duplicate_result=is_result & (moment != first_result),
        missing_id=is_call & col("id").isNull(),
        duplicate_call=is_call & (place != first_call),
        unanswered=is_call & first_result.isNull(),
        unknown_dependency=is_need & first_call.isNull(),
        cyclic_dependency=col("call.is_stuck")
        | (is_need & (first_call["moment"] > moment)),
    )

    def ranked(name: Column, rank: Column) -> Column:
        return when(
            name.isNotNull(),
            _struct(step=col("step"), rank=rank, name=concat_ws(":", "call.id", name)),
        )

    problems = array_compact(
        transform(concat(found, coalesce("call.faults", array())), ranked)
    )
    added = {"answers": when(is_result, first_call), "problem": explode_outer(problems)}
    linked = join_dimension(mentions, links.hint("shuffle_hash"), _CALL_KEY, "left")
    return (
        linked.withColumns(added)
        .select(*_MESSAGE_KEY, *added)
        .dropna(how="all", subset=list(added))
    )


def _merge_message_rows(parts: DataFrame) -> DataFrame:
    """One row of each message's copies and findings, with all its ``problems`` and its ``order``."""
    fields = (
        first(name, ignorenulls=True).alias(name)
        for name in ("turn", "role", "message", "answers")
    )
    rows = parts.groupBy(*_MESSAGE_KEY).agg(
        *fields, sort_array(collect_set("problem")).alias("found")
    )
    own = _label_conditions(
        missing_turn=col("turn").isNull(),
        unknown_role=~col("role").isin(*ROLES).eqNullSafe(True),
    )
    place = coalesce("answers", struct("moment", lit(_OWN_STEP).alias("step")))
    order = struct(place.alias("place"), "moment")
    return rows.withColumns(
        {"order": order, "problems": concat(array_compact(own), "found.name")}
    )


def _label_conditions(**conditions: Column) -> Column:
    """For each condition its name if it holds, and otherwise null."""
    return array(*(when(condition, name) for name, condition in conditions.items()))


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
