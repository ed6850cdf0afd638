"""Formatting chats in which an assistant calls tools, with built-in functions only.

Logs deliver a call and its result as separate messages, often out of order, twice or not at all.
They are joined by identifier. The calls of a message are put in an order in which each comes after
those whose output it uses, and each result is placed right behind the message of its call.
Arguments are checked against the tool's schema, and every message is written as canonical JSON.

Nothing is gathered per conversation, so one of any length is spread over the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    format_string,
    isnull,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    unhex,
    when,
)

from tillmark.llm.groups import join_by_size, stored
from tillmark.llm.json_schema import find_violations
from tillmark.llm.json_text import REJECTION_REASONS, refusal
from tillmark.operators.skew import salted_join

# An argument takes the output of another call by holding {"$ref": "<its id>"}.
_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]|\\.)*+")\}'
_CALL_KEYS = ["conv_id", "call_id"]


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link, order, validate and serialise the messages of chats.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_call_id`` and ``tool_calls``,
    an array of ``id``, ``name`` and ``arguments`` as JSON text. A message with the role ``tool`` is
    the result of the call ``tool_call_id``. ``tools`` has ``name`` and the schema ``parameters``.

    Returns a row per distinct message: ``conv_id``, ``turn``, ``role``, ``json`` (sorted keys, no
    spaces, no null fields), ``problems`` and ``valid``. Sorting a conversation by ``sort_turn``,
    ``step`` and ``json`` gives its canonical order. Faulty messages stay, with these ``problems``:

    - for a call, after its place in the log: ``missing_id``, ``duplicate_id``, ``unknown_tool``,
      ``unknown_reference`` (to no call of this or an earlier turn), ``cycle`` (it waits for itself,
      or for a call that does), ``no_result``, and each broken or ``unchecked`` schema rule;
    - likewise for arguments that stay as a JSON string: ``malformed_arguments``,
      ``oversized_arguments`` (over 16 MB), ``too_deep_arguments`` (over 256 levels) and
      ``overflowing_arguments`` (a number beyond double precision's range);
    - for a result: ``orphan_result``, ``duplicate_result`` and ``result_before_call``;
    - for any message: ``incomplete_message``, if its conversation, turn or role is null.

    Null text is left out of the JSON, and empty or long text is written whole. Repeated rows count
    once. Of calls or results with one id, the earliest holds it, and ties go by content. Calls that
    are free to run keep their logged order. Without a conversation nothing links. Of tools with one
    name the greatest schema text counts, and a null or unreadable schema allows anything. Empty
    tables give no rows or unknown tools, and other columns are ignored.
    """
    fields = "conv_id", "turn", "role", "text", "tool_call_id", "tool_calls"
    is_result = col("role").eqNullSafe("tool")
    is_plain = ~is_result & ~coalesce(size("tool_calls") > 0, lit(False))
    # Most of a chat's text is in plain messages, which take no part in any join.
    plain = messages.filter(is_plain).select(*fields[:4]).distinct()
    digest = unhex(md5(to_json(struct(*fields))))
    traffic = messages.filter(~is_plain).select(*fields).distinct()
    rows = stored(traffic.withColumn("message", digest))
    calls = stored(_order_calls(rows.filter(~is_result)))
    results = rows.filter(is_result).withColumnRenamed("tool_call_id", "call_id")

    # One row per identifier on each side, so a reused id cannot multiply rows in the joins.
    first_call = F.min(struct("turn", "message", "place", "step", "name")).alias("call")
    first_result = F.min(struct("turn", "message")).alias("result")
    called = calls.dropna(subset=_CALL_KEYS).groupBy(*_CALL_KEYS).agg(first_call)
    answered = results.dropna(subset=_CALL_KEYS).groupBy(*_CALL_KEYS).agg(first_result)
    links = stored(called.join(answered.hint("shuffle_hash"), _CALL_KEYS, "full")).hint(
        "shuffle_hash"
    )

    callers = rows.filter(~is_result).join(
        _validate_calls(calls, links, tools), "message"
    )
    said = _format_messages(callers.unionByName(plain, allowMissingColumns=True))
    formatted = said.unionByName(_format_linked_results(results, links))
    incomplete = col("conv_id").isNull() | col("turn").isNull() | col("role").isNull()
    problems = concat("problems", _active_flag_names(incomplete_message=incomplete))
    return formatted.withColumn("problems", problems).withColumn(
        "valid", size("problems") == 0
    )


def _order_calls(callers: DataFrame) -> DataFrame:
    """A row per call, with its logged ``place``, its topological ``step`` and its ``uses``."""

    def screen(call: Column) -> Column:
        return struct(call.alias("call"), refusal(call["arguments"]).alias("refusal"))

    def describe(screened: Column, place: Column) -> Column:
        call = screened["call"]
        arguments = to_json(_try_parse_json(call["arguments"], screened["refusal"]))
        quoted = regexp_extract_all(
            coalesce(arguments, lit("")), lit(_REFERENCE_PATTERN)
        )
        uses = transform(quoted, lambda name: try_parse_json(name).cast("string"))
        return struct(
            place.alias("place"),
            call["id"].alias("call_id"),
            call["name"].alias("name"),
            call["arguments"].alias("raw_arguments"),
            screened["refusal"].alias("refusal"),
            array_distinct(uses).alias("uses"),
        )

    calls = transform(transform("tool_calls", screen), describe)
    described = callers.select("conv_id", "turn", "message", calls.alias("calls"))
    steps = described.select(
        "conv_id",
        "turn",
        "message",
        posexplode(_topological_sort(col("calls"))).alias("step", "c"),
    )
    return steps.select("conv_id", "turn", "message", "step", "c.call.*", "c.in_cycle")


def _topological_sort(calls: Column) -> Column:
    """Kahn's algorithm: in each wave, take the calls that use none of those still waiting."""

    def wave(state: Column, _: Column) -> Column:
        waiting = state["waiting"]

        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["uses"], waiting["call_id"]), lit(False)
            )

        ready = F.filter(waiting, lambda call: ~is_blocked(call))
        advanced = struct(
            concat(state["done"], ready).alias("done"),
            F.filter(waiting, is_blocked).alias("waiting"),
            (size(ready) > 0).alias("moving"),
        )
        return when(state["moving"], advanced).otherwise(state)

    def listed(part: Column, in_cycle: bool) -> Column:
        return transform(
            part,
            lambda call: struct(call.alias("call"), lit(in_cycle).alias("in_cycle")),
        )

    def finish(state: Column) -> Column:
        return concat(listed(state["done"], False), listed(state["waiting"], True))

    start = struct(
        F.slice(calls, 1, 0).alias("done"),
        calls.alias("waiting"),
        lit(True).alias("moving"),
    )
    return aggregate(calls, start, wave, finish)


def _validate_calls(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """For each ``message``, its ``calls`` in order and their ``problems``."""
    schemas = tools.groupBy("name").agg(F.max("parameters").alias("schema"))
    canonical = to_json(_try_parse_json(col("schema"), refusal(col("schema"))))
    schemas = stored(schemas.withColumns({"schema": canonical, "known": lit(True)}))
    schema_bytes = octet_length(concat_ws("", "name", "schema"))
    used = calls.select(
        "conv_id", "turn", "message", "place", explode("uses").alias("call_id")
    )
    is_later = col("call.turn") > col("turn")
    dangling = (
        salted_join(used, links, _CALL_KEYS, "left")
        .filter(col("call").isNull() | is_later)
        .select("message", "place", lit(True).alias("dangles"))
        .distinct()
    )
    linked = salted_join(calls, links, _CALL_KEYS, "left").join(
        dangling, ["message", "place"], "left"
    )
    joined = join_by_size(
        linked, schemas, "name", "left", row_bytes=schema_bytes, counted=calls
    )
    joined = joined.withColumn(
        "arguments", _try_parse_json(col("raw_arguments"), col("refusal"))
    )
    holds_id = (col("call.message") == col("message")) & (
        col("call.place") == col("place")
    )
    faults = _active_flag_names(
        missing_id=col("call_id").isNull(),
        duplicate_id=~holds_id,
        unknown_tool=col("known").isNull(),
        **{
            f"{reason}_arguments": col("refusal") == reason
            for reason in REJECTION_REASONS
        },
        unknown_reference=col("dangles"),
        cycle=col("in_cycle"),
        no_result=col("result").isNull() | ~holds_id,
    )
    broken = find_violations(col("arguments"), try_parse_json("schema"), col("schema"))
    problems = transform(
        concat(faults, broken), lambda name: concat_ws(":", "place", name)
    )
    # Arguments that are no JSON are kept as a JSON string.
    as_text = col("raw_arguments").cast("variant")
    call = struct(
        coalesce("arguments", as_text).alias("arguments"),
        col("call_id").alias("id"),
        "name",
    )
    entry = struct("step", _to_json(call).alias("json"), problems.alias("problems"))
    entries = joined.select("message", entry.alias("entry"))
    return entries.groupBy("message").agg(
        sort_array(collect_list("entry")).alias("calls")
    )


def _format_messages(rows: DataFrame) -> DataFrame:
    """Format the messages other than results, with their ``calls`` if they have any."""
    plain = _to_json(struct(col("text").alias("content"), "role"))
    # The calls are canonical already, and their key sorts last.
    fields = nullif(substr(plain, lit(2), length(plain) - 2), lit(""))
    calls = format_string('"tool_calls":[%s]', array_join("calls.json", ","))
    with_calls = format_string("{%s}", concat_ws(",", fields, calls))
    body = when(isnull("calls"), plain).otherwise(with_calls)
    problems = coalesce(flatten("calls.problems"), array())
    return _select_output_columns(rows, col("turn"), lit(0), body, problems)


def _format_linked_results(results: DataFrame, links: DataFrame) -> DataFrame:
    body = struct(
        col("text").alias("content"),
        col("call.name").alias("name"),
        "role",
        col("call_id").alias("tool_call_id"),
    )
    problems = _active_flag_names(
        orphan_result=col("call").isNull(),
        duplicate_result=col("result.message") != col("message"),
        result_before_call=col("turn") < col("call.turn"),
    )
    sort_turn = coalesce("call.turn", "turn")
    step = coalesce(col("call.step") + 1, lit(0))
    linked = salted_join(results, links, _CALL_KEYS, "left")
    return _select_output_columns(linked, sort_turn, step, _to_json(body), problems)


def _select_output_columns(
    rows: DataFrame, sort_turn: Column, step: Column, body: Column, problems: Column
) -> DataFrame:
    return rows.select(
        "conv_id",
        "turn",
        "role",
        sort_turn.alias("sort_turn"),
        step.alias("step"),
        body.alias("json"),
        problems.alias("problems"),
    )


def _try_parse_json(text: Column, refused: Column) -> Column:
    return when(refused.isNull(), try_parse_json(text))


def _to_json(body: Column) -> Column:
    return to_json(body, {"ignoreNullFields": "true"})


def _active_flag_names(**conditions: Column) -> Column:
    """The names of the conditions that hold."""
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )
