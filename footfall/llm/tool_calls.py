"""Convert chat logs with tool calls into ordered, validated, canonical JSON using built-in Spark functions.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and
``tool_call_id``. ``tool_calls`` is a JSON array of objects with ``id``, ``name`` and ``arguments``; the
last two may be nested under ``function``, and the arguments may be a JSON-encoded string. A message with
the role ``tool`` is the result of the call identified by ``tool_call_id``. An argument ``{"$ref": "<id>"}``
references the result of another call, made in the same message or an earlier turn.

No step collects a whole conversation, so conversations of any length stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from footfall.functions.literals import Sql, literal, alias_expressions, struct_of
from footfall.llm.expressions import count_below, let
from footfall.llm.frames import repartition_if_small
from footfall.llm.json_schema import Schema, error_if, validate_json
from footfall.llm.json_text import (
    NONCANONICAL_NUMBER_PATTERN,
    split_json_array,
    normalize_numbers,
)
from footfall.operators.joins import hint_lookup_join, estimate_row_equivalents
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import materialize

SORT_COLUMNS = ("conv_id", "turn", "message", "step")
# Occurrences of a call ID are counted in two stages: within buckets of this many turns, then across buckets.
TURNS_PER_RUN = 1_024

_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
# xxhash64 skips nulls, so include a null indicator for each column.
_CONTENT_HASH = (
    f"xxhash64({', '.join(f'{name} is null, {name}' for name in _MESSAGE_COLUMNS)})"
)
_IS_RESULT = "role <=> 'tool'"
_CALL_LIST = "try_cast(try_parse_json(tool_calls) as array<variant>)"
_TOPOLOGICAL_SORT_STATE_TYPE = (
    "struct<ready: array<int>, waiting: array<int>, done: array<int>>"
)
_IS_REFERENCE = "kind = 'OBJECT<`$ref`: STRING>'"
# A regex is safe here: canonical JSON serializes a reference only one way, and quotes inside strings are escaped.
_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result. Sorting by ``SORT_COLUMNS`` gives the transcript.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Each message is followed by its calls in
    dependency order, and each call by its result, regardless of where that was logged. Besides ``SORT_COLUMNS``,
    each row has ``kind``, ``call_id``, ``json`` (compact, with sorted keys) and ``problems``:

    - Messages: ``malformed_calls`` if ``tool_calls`` is not an array; the JSON then includes it as raw text.
    - Calls: ``missing_id``, ``duplicate_id`` (within a turn), ``unanswered``, ``cyclic_reference`` (including
      calls that depend on a cycle; these sort last), ``unknown_reference``, ``unknown_tool``,
      ``malformed_arguments`` or ``inexact_number`` (both preserved as text), and any schema violations in
      the arguments. An invalid call does not affect the other calls in its message.
    - Results: ``early_result`` if logged before the call; ``orphan_result`` and ``duplicate_result``,
      which stay in the turn where they were logged.

    Input rows are deduplicated and other columns are ignored. Distinct messages in the same turn are ordered
    by ``message``, a content hash. A later turn may reuse an ID: a result is matched to the latest turn at or
    before its own with a call of that ID, falling back to the first such turn. If that turn has multiple calls or
    results, the first is linked. Null turns sort first, null ``conv_id`` values form one conversation, and a null
    role or text is null in the JSON. ``messages`` is scanned several times, so it should be a persisted table.
    """
    messages = with_columns(messages.select(*_MESSAGE_COLUMNS), message=_CONTENT_HASH)
    chat_messages = messages.where(f"not {_IS_RESULT}")
    results = messages.where(_IS_RESULT)
    calls = materialize(_validate_calls(repartition_if_small(chat_messages), tools))
    indexed_calls, results = _assign_occurrence_index(calls, results)

    # Reduce each side to one row per ID occurrence, so the hash table stays small and duplicates cause no fan-out.
    first_calls = _aggregate_by_link_key(
        indexed_calls, "id", asked="min(struct(turn, message, step, name))"
    )
    first_results = _aggregate_by_link_key(
        results, "tool_call_id", answered="min(struct(turn, message))"
    )
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), "link", "left")
    ).hint("shuffle_hash")
    return (
        _build_message_rows(chat_messages)
        .unionByName(_build_call_rows(calls, links))
        .unionByName(_build_result_rows(results, links))
    )


def _build_link_key(call_id: Sql, occurrence: Sql = "use") -> Sql:
    return f"struct(conv_id, {call_id} as call_id, {occurrence} as use)"


def _assign_occurrence_index(calls: DataFrame, results: DataFrame) -> list[DataFrame]:
    """Add ``use``, the zero-based occurrence index of the call ID, to calls and results."""
    keyed_dfs = [
        with_columns(
            df, mention=f"struct({_build_link_key(call_id, '0L')} as link, turn)"
        )
        for df, call_id in ((calls, "id"), (results, "tool_call_id"))
    ]
    call_keys, result_keys = (
        df.select("mention.*").where("link.call_id is not null") for df in keyed_dfs
    )
    reused_ids = aggregate_by(
        call_keys, ["link"], is_reused="min(struct(turn)) < max(struct(turn))"
    ).where("is_reused")
    if (reused_ids := materialize(reused_ids.select("link"))).isEmpty():
        return [with_columns(df, use="0L") for df in (calls, results)]

    all_keys = with_columns(call_keys, asks="1").union(
        with_columns(result_keys, asks="0")
    )
    turns = aggregate_by(all_keys, ["link", "turn"], asks="max(asks)")
    turns = turns.join(
        hint_lookup_join(reused_ids, estimate_row_equivalents(reused_ids)),
        "link",
        "left_semi",
    )
    turns = materialize(with_columns(turns, run=f"struct(turn div {TURNS_PER_RUN})"))
    buckets = aggregate_by(turns, ["link", "run"], asks="sum(asks)")
    buckets = buckets.selectExpr(
        "link",
        "run",
        "sum(asks) over (partition by link order by run) - asks as before",
    )
    occurrence_expr = (
        "before + sum(asks) over (partition by link, run order by turn) - 1 as use"
    )
    occurrences = turns.join(buckets, ["link", "run"]).selectExpr(
        "struct(link, turn) as mention", occurrence_expr
    )
    occurrences = materialize(occurrences.where("use > 0"))
    occurrences = hint_lookup_join(occurrences, estimate_row_equivalents(occurrences))
    return [
        with_columns(df.join(occurrences, "mention", "left"), use="nvl(use, 0)")
        for df in keyed_dfs
    ]


def _aggregate_by_link_key(
    df: DataFrame, call_id: str, **aggregations: Sql
) -> DataFrame:
    return aggregate_by(
        with_columns(df.where(f"{call_id} is not null"), link=_build_link_key(call_id)),
        ["link"],
        **aggregations,
    )


def _validate_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per call, with its ``step``, validation errors (``faults``) and references to ``earlier`` turns."""
    tool_cases = " ".join(
        f"when name = {literal(name)} then {validate_json('arguments', schema, _IS_REFERENCE)}"
        for name, schema in tools.items()
    )
    error_exprs = (
        error_if("placed.is_cyclic", "cyclic_reference"),
        error_if("not is_exact", "inexact_number"),
        f"case when arguments is null then array('malformed_arguments') {tool_cases} else array('unknown_tool') end",
    )
    return (
        messages.selectExpr(
            "*",
            f"explode(array(transform({_parse_call_list()}, item -> {_parse_call()}))) as calls",
        )
        .where("size(calls) > 0")
        .selectExpr(
            "conv_id",
            "turn",
            "message",
            f"posexplode({_sort_topologically('calls')}) as (rank, placed)",
        )
        .selectExpr("*", "placed.one.*")
        .selectExpr(
            *(
                "conv_id",
                "turn",
                "message",
                "2 * rank + 1 as step",
                "id",
                "name",
                "placed.earlier",
            ),
            "to_json(coalesce(arguments, cast(unread as variant))) as arguments",
            f"concat({', '.join(error_exprs)}) as faults",
        )
    )


def _parse_call_list() -> Sql:
    """Parse ``tool_calls`` into each call's ``value`` and ``is_exact``, plus its raw ``text`` if parsed individually."""
    parse_element = let(
        struct_of(
            value="try_parse_json(spelled.text)",
            text="written",
            is_exact="spelled.is_exact",
        ),
        spelled=normalize_numbers("written"),
    )
    parse_array = f"transform({_CALL_LIST}, value -> {struct_of(value='value', text='string(null)', is_exact='true')})"
    return (
        f"if(tool_calls is null, null, coalesce(if(tool_calls rlike {literal(NONCANONICAL_NUMBER_PATTERN)}, null, {parse_array}),"
        f" transform({split_json_array('tool_calls')}, written -> {parse_element})))"
    )


def _parse_call() -> Sql:
    """Extract the fields of an ``item`` from :func:`_parse_call_list`, using a lenient parser if its value is null."""

    def extract_field(name: str, data_type: str) -> Sql:
        paths = f"'$.{name}'", f"'$.function.{name}'"
        strict = (
            f"try_variant_get(item.value, {path}, '{data_type}')" for path in paths
        )
        lenient = (
            f"cast(get_json_object(refused, {path}) as {data_type})" for path in paths
        )
        return f"coalesce({', '.join([*strict, *lenient])})"

    quoted_ref_ids = f"regexp_extract_all(coalesce(to_json(parsed), ''), {literal(_REFERENCE_PATTERN)}, 1)"
    return let(
        struct_of(
            id=extract_field("id", "string"),
            name=extract_field("name", "string"),
            arguments="parsed",
            unread="if(parsed is null, coalesce(written, refused), null)",
            is_exact="item.is_exact and spelled.is_exact",
            needs=f"array_distinct(transform({quoted_ref_ids}, one -> string(parse_json(one))))",
        ),
        refused="if(item.value is null, item.text, null)",
        given=f"coalesce({extract_field('arguments', 'variant')}, parse_json('{{}}'))",
        written="if(schema_of_variant(given) = 'STRING', string(given), null)",
        spelled=normalize_numbers("written"),
        parsed="if(refused is null, if(written is null, given, try_parse_json(spelled.text)), null)",
    )


def _sort_topologically(calls: Sql) -> Sql:
    """Sort one message's calls topologically, by longest dependency chain and then by input order.

    References are edges, numbered so that each call's incoming edges are consecutive. Each iteration visits only
    the outgoing edges of newly ready calls, and a call is ready once all its incoming edges have been visited.
    Calls in or downstream of a cycle never become ready.
    """
    source_index = let(
        "if(get(ids, at) = id, by_id[at].number, null)", at=count_below("ids", "id")
    )
    edge = struct_of(source="source", target="target", run="if(i = 0, size(inputs), 0)")
    incoming_edges = let(
        f"transform(inputs, (source, i) -> {edge})", inputs="array_compact(found)"
    )
    outgoing_edges = let(
        "transform(array_repeat(first, beyond - first), (at, i) -> leaving[at + i].number)",
        first=count_below("starts", "ready"),
        beyond=count_below("starts", "ready + 1"),
    )
    last_edge = "number + refs[number].run - 1"
    next_state = let(
        struct_of(
            ready="transform(complete, number -> refs[number].target)",
            waiting=f"array_except(arrived, flatten(transform(complete, number -> sequence(number, {last_edge}))))",
            done="concat(state.done, state.ready)",
        ),
        arrived=f"sort_array(concat(state.waiting, flatten(transform(state.ready, ready -> {outgoing_edges}))))",
        complete=f"filter(arrived, (number, i) -> refs[number].run > 0 and get(arrived, i - number + {last_edge}) = {last_edge})",
    )
    initial_state = f"cast(struct(array_except(everyone, refs.target), array(), array()) as {_TOPOLOGICAL_SORT_STATE_TYPE})"
    external_refs = (
        f"filter({calls}[number].needs, (id, i) -> sources[number][i] is null)"
    )
    sorted_call = struct_of(
        one=f"{calls}[number]", is_cyclic="rank >= size(done)", earlier=external_refs
    )
    return let(
        f"transform(array_union(done, everyone), (number, rank) -> {sorted_call})",
        everyone=f"transform({calls}, (one, number) -> number)",
        by_id=f"sort_array(transform(filter(everyone, i -> {calls}[i].id is not null),"
        f" i -> {struct_of(id=f'{calls}[i].id', number='i')}))",
        ids="by_id.id",
        sources=f"transform({calls}, one -> transform(one.needs, id -> {source_index}))",
        refs=f"flatten(transform(sources, (found, target) -> {incoming_edges}))",
        leaving=f"sort_array(transform(refs, (one, i) -> {struct_of(source='one.source', number='i')}))",
        starts="leaving.source",
        done=f"aggregate(everyone, {initial_state}, (state, unused) -> if(size(state.ready) = 0, state, {next_state})).done",
    )


def _build_message_rows(messages: DataFrame) -> DataFrame:
    is_malformed = (
        f"trim(tool_calls) not in ('', 'null') and {_parse_call_list()} is null"
    )
    messages = with_columns(
        messages, step="0", unread=f"if({is_malformed}, tool_calls, null)"
    )
    message_fields = {"role": "role", "content": "text"}
    return _rows(
        messages.select(*SORT_COLUMNS, "role", "text", "unread").distinct(),
        kind="'message'",
        call_id="string(null)",
        json=f"if(unread is null, {_to_canonical_json(**message_fields)}, {_to_canonical_json(**message_fields, tool_calls='unread')})",
        problems=error_if("unread is not null", "malformed_calls"),
    )


def _build_call_rows(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Build the output rows for calls. The join key ``place`` is unique, so arguments are shuffled once without skew."""
    calls = with_columns(calls, place=f"struct({', '.join(SORT_COLUMNS)})")
    references = with_columns(
        calls.selectExpr("conv_id", "place", "explode(earlier) as id"),
        link=_build_link_key("id", "0L"),
    )
    dangling_refs = references.join(links, "link", "left").where(
        "not coalesce(asked.turn < place.turn, false)"
    )
    dangling_refs = dangling_refs.selectExpr("place", "true as dangles").distinct()
    link_status = links.selectExpr(
        "struct(link.conv_id, asked.turn, asked.message, asked.step) as place",
        "answered is not null as is_answered",
    )
    annotated_calls = (
        calls.drop(*SORT_COLUMNS)
        .dropDuplicates(["place"])
        .join(link_status, "place", "left")
        .join(dangling_refs, "place", "left")
    )
    error_exprs = (
        error_if("id is null", "missing_id"),
        error_if("id is not null and is_answered is null", "duplicate_id"),
        error_if("not is_answered", "unanswered"),
        error_if("dangles", "unknown_reference"),
    )
    return _rows(
        annotated_calls.select("*", "place.*"),
        kind="'call'",
        call_id="id",
        json=_to_canonical_json(
            role="'tool_call'",
            id="id",
            name="name",
            arguments="try_parse_json(arguments)",
        ),
        problems=f"concat({', '.join(error_exprs)}, faults)",
    )


def _build_result_rows(results: DataFrame, links: DataFrame) -> DataFrame:
    error_exprs = (
        error_if("asked is null", "orphan_result"),
        error_if("asked is not null and not is_linked", "duplicate_result"),
        error_if("is_linked and answered.turn < asked.turn", "early_result"),
    )
    results = results.select(
        "conv_id", "turn", "message", "text", "tool_call_id", "use"
    ).distinct()
    results = with_columns(results, link=_build_link_key("tool_call_id")).join(
        links, "link", "left"
    )
    repositioned_results = with_columns(
        with_columns(results, is_linked="struct(turn, message) <=> answered"),
        turn="if(is_linked, asked.turn, turn)",
        message="if(is_linked, asked.message, message)",
        step="if(is_linked, asked.step + 1, 0)",
    )
    return _rows(
        repositioned_results,
        kind="'result'",
        call_id="tool_call_id",
        json=_to_canonical_json(
            role="'tool'", id="tool_call_id", name="asked.name", content="text"
        ),
        problems=f"concat({', '.join(error_exprs)})",
    )


def _rows(df: DataFrame, **columns: Sql) -> DataFrame:
    return df.selectExpr(*SORT_COLUMNS, *alias_expressions(columns))


def _to_canonical_json(**members: Sql) -> Sql:
    """Serialize a JSON object with sorted keys and explicit nulls. Variants already sort their keys at every depth."""
    return f"to_json(struct({', '.join(alias_expressions(dict(sorted(members.items()))))}), map('ignoreNullFields', 'false'))"
