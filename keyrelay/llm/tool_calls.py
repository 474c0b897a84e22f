"""Convert chat logs with tool use to canonical JSON transcripts using built-in Spark SQL functions.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``, and optionally
``tool_calls`` (``id``, ``name``, ``arguments`` as JSON text, and the ids it ``depends_on``) and the
``tool_call_id`` that a message of role 'tool' responds to. Logs list calls and results in arrival
order; a transcript orders every call after its dependencies, and every result after its call.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from keyrelay.functions.strict_json import ends_with_sentinel, parse_with_sentinel
from keyrelay.llm.documents import broadcast_if_small
from keyrelay.llm.expressions import let
from keyrelay.llm.json_schema import PLAIN_NUMBER, Schema, find_violations
from keyrelay.operators.sequences import running_count, build_sequences
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
RESULT_ROLE = "tool"

_MESSAGE_ORDER = ["turn", "message_key"]
_ENTRY_ORDER = ["turn", "layer", "message_key", "step", "is_note"]
_RESULT_JOIN_KEYS = ["link_key", "occurrence"]

# Splits any text into strings (possibly unterminated), bare words or numbers, and punctuation.
_JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\s\[\]{}:,]++|[\s\[\]{}:,]++'
_EXPONENT_FORM = r"(?<![^\s\[:,])-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][-+]?\d{1,3}"


def format_conversations(
    messages: DataFrame, tool_schemas: Mapping[str, Schema], max_messages: int = 256
) -> DataFrame:
    """Serialise conversations, validating tool arguments against JSON Schemas keyed by tool name.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, sorted ``problems`` and ``json``.
    Conversations are split into parts of at most ``max_messages`` to bound the row size. The JSON
    has sorted keys, no extra whitespace, no null fields, and arguments as JSON values. Numbers have
    no trailing zeros, and no exponent within 21 digits before the decimal point and 17 after.

    Problems are reported without dropping data. They are 'unknown_tool', 'invalid_json', schema
    violations, 'dependency_cycle', 'unknown_dependency' (no such call in this or an earlier turn),
    'missing_result' and 'orphan_result'. If a call id is reused or null, its n-th call is matched
    to its n-th result.

    Duplicate rows count once. Null turns sort first. Messages within a turn are ordered by their
    call dependencies, then by hash. A null role becomes 'unknown' and null text becomes an empty
    string. Null ``conv_id``s form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    normalised = _normalise_messages(messages)
    sample_source = normalised.withColumns(
        {"layer": lit(0), "step": lit(0), "is_note": lit(False)}
    )
    ordered = build_sequences(
        _build_entries(normalised, tool_schemas),
        ["conversation"],
        _ENTRY_ORDER,
        sample_from=sample_source,
    )
    numbered = ordered.scan(position=running_count(isnotnull("json")))
    part = floor((col("position") - 1) / max_messages).alias("part")
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    transcript = concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}"))
    return (
        numbered.grouped(part)
        .agg(
            count("json").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            sort_array(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
            transcript.alias("json"),
        )
        .select(
            "conversation.conv_id", "part", "n_messages", "n_calls", "problems", "json"
        )
    )


def _build_entries(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Build each message's ``json``, ``n_calls``, ``problems`` and sort key within ``conversation``.

    A result inherits the sort key of its call's message, with that call's rank as its ``step``.
    Rows without JSON only report problems.
    """
    validated = _with_validated_calls(messages, tool_schemas)
    is_result = col("role") == RESULT_ROLE
    call_refs = transform(
        "calls", lambda call: call.dropFields("arguments", "name", "problems")
    )
    tool_use = materialize(
        validated.where(is_result | col("has_calls")).select(
            "conversation",
            *_MESSAGE_ORDER,
            "tool_call_id",
            when(is_result, _message_json()).alias("json"),
            call_refs.alias("calls"),
        )
    )
    calls = tool_use.select("*", posexplode("calls").alias("rank", "call"))
    calls = calls.withColumns(
        {"step": col("rank") + 1, "link_key": _link_key("call.id")}
    )

    chat_entries = validated.where(~is_result).select(
        "conversation",
        *_MESSAGE_ORDER,
        _message_json().alias("json"),
        flatten("calls.problems").alias("problems"),
        size("calls").alias("n_calls"),
    )
    entries = (
        chat_entries.unionByName(
            _join_tool_results(calls, tool_use), allowMissingColumns=True
        )
        .unionByName(_unknown_dependencies(calls), allowMissingColumns=True)
        .fillna({"step": 0, "is_note": False, "n_calls": 0})
    )
    return _with_layers(entries, _dependencies_within_turns(tool_use))


def _dependencies_within_turns(tool_use: DataFrame) -> DataFrame:
    """Return the (``message``, ``needed``) dependency edges between messages of the same turn."""

    def explode_call_ids(ids: Column) -> DataFrame:
        exploded = tool_use.select(_message_ref(), explode(ids).alias("id"))
        call = struct("message.conversation", "message.turn", "id").alias("call")
        return exploded.select("message", call)

    call_ids = col("calls.id")
    dependency_ids = array_compact(flatten(array_compact("calls.depends_on")))
    callers = (
        explode_call_ids(call_ids).groupBy("call").agg(F.min("message").alias("needed"))
    )
    joined = salted_lookup_join(
        explode_call_ids(array_except(dependency_ids, call_ids)),
        callers,
        ["call"],
        ["message"],
        "inner",
    )
    return materialize(joined.select("message", "needed").distinct())


def _with_layers(entries: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Add each message's topological ``layer`` and flag dependency cycles."""
    layers = list(_waiting_messages(dependencies))
    if not layers:
        return entries.withColumn("layer", lit(0))
    agg_exprs = F.max("layer").alias("layer"), bool_or("is_stuck").alias("is_stuck")
    message_layers = materialize(
        reduce(DataFrame.union, layers).groupBy("message").agg(*agg_exprs)
    )
    existing_problems = coalesce("problems", array())
    return (
        entries.select("*", _message_ref())
        .join(
            broadcast_if_small(message_layers, octet_length(to_json("message"))),
            "message",
            "left",
        )
        .withColumn(
            "problems",
            concat(existing_problems, _flags(dependency_cycle=col("is_stuck"))),
        )
        .fillna({"layer": 0})
        .drop("message", "is_stuck")
    )


def _waiting_messages(dependencies: DataFrame) -> Iterator[DataFrame]:
    """Run Kahn's algorithm with one join per ``layer``, yielding the messages pending at each.

    If a pass makes no progress, the remaining messages are in or downstream of a cycle and are
    marked ``is_stuck``.
    """
    layer, edge_count = 0, dependencies.count()
    while edge_count:
        layer = layer + 1
        pending = dependencies.select("message").distinct()
        unresolved = salted_lookup_join(
            dependencies, pending.toDF("needed"), ["needed"], ["message"], "left_semi"
        )
        dependencies = materialize(unresolved)
        remaining = dependencies.count()
        yield pending.withColumns(
            {"layer": lit(layer), "is_stuck": lit(remaining == edge_count)}
        )
        edge_count = 0 if remaining == edge_count else remaining


def _join_tool_results(calls: DataFrame, tool_use: DataFrame) -> DataFrame:
    result = struct(*_MESSAGE_ORDER, "json").alias("result")
    results = tool_use.where("json IS NOT NULL").withColumn(
        "link_key", _link_key("tool_call_id")
    )
    numbered_calls = _with_occurrence_number(calls, [*_MESSAGE_ORDER, "step"]).select(
        *_RESULT_JOIN_KEYS, *_MESSAGE_ORDER, "step"
    )
    numbered_results = _with_occurrence_number(results, _MESSAGE_ORDER).select(
        *_RESULT_JOIN_KEYS, result
    )
    # Build the hash table on the narrow side. Join keys are unique per side, so there is no skew.
    joined = numbered_calls.hint("shuffle_hash").join(
        numbered_results, _RESULT_JOIN_KEYS, "full"
    )
    is_orphan = isnull("step")
    result_sort_key = col("result").dropFields("json")
    sort_key = when(is_orphan, result_sort_key).otherwise(struct(*_MESSAGE_ORDER))
    return joined.select(
        "link_key.conversation",
        *(sort_key[name].alias(name) for name in _MESSAGE_ORDER),
        "step",
        "result.json",
        _flags(missing_result=isnull("result"), orphan_result=is_orphan).alias(
            "problems"
        ),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    def col_or_null(name: str) -> Column:
        return col(name) if name in messages.columns else lit(None)

    role = coalesce(col("role").cast("string"), lit("unknown"))
    has_calls_column = (
        dict(messages.dtypes).get("tool_calls", "").startswith("array<struct")
    )
    raw_calls = (
        col("tool_calls") if has_calls_column else lit(None).cast(TOOL_CALLS_TYPE)
    )
    calls = when(role != RESULT_ROLE, array_compact(raw_calls))
    normalised = messages.select(
        # Wrap the id in a struct to make it a null-safe key.
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        role.alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        col_or_null("tool_call_id").cast("string").alias("tool_call_id"),
        coalesce(calls, array()).alias("calls"),
        raw_calls.isNotNull().alias("has_calls"),
    )
    content = to_json(struct("role", "tool_call_id", "calls"))
    return normalised.withColumn("message_key", xxhash64("text", content))


def _with_validated_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Sort each message's ``calls``, parse their ``arguments`` and list their ``problems``."""

    def validate_call(call: Column, is_in_cycle: Column) -> Column:
        def with_arguments(arguments: Column) -> Column:
            violations = when(lit(False), array())
            for name, schema in tool_schemas.items():
                violations = violations.when(
                    call["name"] == name, find_violations(arguments, schema, name)
                )
            flags = _flags(
                invalid_json=arguments.isNull(), dependency_cycle=is_in_cycle
            )
            return struct(
                coalesce(arguments, call["arguments"].cast("variant")).alias(
                    "arguments"
                ),
                *(call[name].alias(name) for name in ("depends_on", "id", "name")),
                concat(violations.otherwise(lit(["unknown_tool"])), flags).alias(
                    "problems"
                ),
            )

        return let(
            let(_expand_exponents(call["arguments"]), _parse_single_json_value),
            with_arguments,
        )

    def validate_sorted_calls(state: Column) -> Column:
        all_calls = concat(state["placed"], state["waiting"])
        return transform(
            all_calls,
            lambda call, rank: validate_call(call, rank >= size(state["placed"])),
        )

    return messages.withColumn(
        "calls", let(_topological_sort(col("calls")), validate_sorted_calls)
    )


def _expand_exponents(text: Column) -> Column:
    """Expand scientific notation outside strings, since Spark treats 1e2 and 100 as distinct."""

    def expand_token(token: Column) -> Column:
        number = when(
            token.rlike(rf"\A{_EXPONENT_FORM}\z"), token.try_cast(PLAIN_NUMBER)
        )
        decimal_text = to_json(number.cast("variant"))
        return when(number == token.try_cast("double"), decimal_text).otherwise(token)

    tokens = regexp_extract_all(text, lit(_JSON_TOKEN), 0)
    rewritten = array_join(transform(tokens, expand_token), "")
    return when(text.rlike(_EXPONENT_FORM), rewritten).otherwise(text)


def _parse_single_json_value(text: Column) -> Column:
    def extract_value(parsed: Column) -> Column:
        return when(
            ends_with_sentinel(parsed, text), try_variant_get(parsed, "$[0]", "variant")
        )

    return let(parse_with_sentinel(text), extract_value)


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm.

    Calls in or downstream of a cycle remain in ``waiting``. Calls from earlier messages already
    sort first. Calls that become ready in the same pass keep their input order.
    """

    def make_state(sorted_calls: Column, pending: Column, is_done: Column) -> Column:
        return struct(
            sorted_calls.alias("placed"),
            pending.alias("waiting"),
            is_done.alias("is_done"),
        )

    def append_ready_calls(state: Column, _: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], pending_ids).eqNullSafe(True)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            blocked = F.filter(state["waiting"], is_blocked)
            return make_state(concat(state["placed"], ready), blocked, size(ready) == 0)

        return when(state["is_done"], state).otherwise(
            let(state["waiting"]["id"], split_pending)
        )

    return aggregate(
        calls, make_state(F.slice(calls, 1, 0), calls, lit(False)), append_ready_calls
    )


def _with_occurrence_number(df: DataFrame, order_by: list[str]) -> DataFrame:
    return (
        build_sequences(df, ["link_key"], order_by)
        .scan(occurrence=running_count())
        .rows()
    )


def _unknown_dependencies(calls: DataFrame) -> DataFrame:
    first_turns = calls.groupBy("link_key").agg(F.min(struct("turn")).alias("first"))
    position_cols = ["conversation", *_MESSAGE_ORDER, "step"]
    dependencies = calls.select(
        *position_cols, explode("call.depends_on").alias("needed")
    )
    joined = salted_lookup_join(
        dependencies.withColumn("link_key", _link_key("needed")),
        first_turns,
        ["link_key"],
        position_cols,
    )
    unknown = joined.where(isnull("first") | (col("first") > struct("turn")))
    return unknown.selectExpr(
        *position_cols, "true AS is_note", "array('unknown_dependency') AS problems"
    )


def _message_json() -> Column:
    """Serialise a message to JSON with sorted keys.

    Fields are listed alphabetically here, and Spark sorts the keys within a variant.
    """

    def format_call(call: Column) -> Column:
        depends_on = when(
            array_size(call["depends_on"]) > 0, sort_array(call["depends_on"])
        )
        return call.withField("depends_on", depends_on).dropFields("problems")

    calls = when(size("calls") > 0, transform("calls", format_call))
    fields = (
        col("text").alias("content"),
        "role",
        "tool_call_id",
        calls.alias("tool_calls"),
    )
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def _message_ref() -> Column:
    return struct("conversation", *_MESSAGE_ORDER).alias("message")


def _link_key(call_id_col: str) -> Column:
    return struct("conversation", col(call_id_col).alias("call_id")).alias("link_key")


def _flags(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
