"""Convert chat logs with tool calls into ordered, validated transcripts in canonical JSON.

A message has `conv_id`, `turn`, `role`, `text`, `call_id`, `tool` and `arguments`. It is a result
if its role is 'tool'. Otherwise it is a call if `tool` is set, or a plain message if not. Arguments
are a JSON object in which `{"$result": "<call_id>"}` references the result of another call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from logweir.functions.text import quote
from logweir.llm.corpus import scratch, stage
from logweir.llm.json_schema import violations
from logweir.llm.ranks import add_group_rank
from logweir.operators.frames import derive, derive_once, summarize, union_all

_TOOL_COLUMNS = ("call_id", "tool", "arguments")
_SHOWN = ("conv_id", "turn", "role", "text", *_TOOL_COLUMNS, "kind", "problems")
_SORT_COLUMNS = ("at_turn", "wave", "kind", "call_id", "turn", "tie")
_RESULT_REFERENCE = r'\{"\$result":"(?:[^"\\]++|\\.)*+"\}'
_TURNS_PER_BLOCK = 256
_LAST_TURN = 2**63 - 1


def transcripts(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping], max_messages: int = 1024
) -> DataFrame:
    """Serialize each conversation's `link_messages` output to a canonical `json` string.

    Canonical JSON has sorted keys, no whitespace and plain number notation, and omits absent
    fields. Also returns `conv_id`, `n_messages`, `n_calls` and `problems` (sorted validation
    errors); a transcript with no errors is suitable for training. Conversations longer than
    `max_messages` are split across rows with a zero-based `part` index.
    """
    message_expr = """to_json(named_struct(
        'content', text,
        'role', role,
        'tool_call', if(kind = 'call', named_struct(
            'arguments', coalesce(try_parse_json(arguments), cast(arguments AS variant)),
            'id', call_id,
            'name', tool), NULL),
        'tool_call_id', if(kind = 'result', call_id, NULL)), map('ignoreNullFields', 'true'))"""
    sorted_json_expr = f"sort_array(collect_list(struct({', '.join(_SORT_COLUMNS)}, {message_expr} AS json))).json"
    return summarize(
        _split_conversations(_prepare_messages(messages, tool_schemas), max_messages),
        ["conv_id", "part"],
        n_messages="count(*)",
        n_calls="count_if(kind = 'call')",
        problems="sort_array(array_distinct(flatten(collect_set(problems))))",
        json=f"""'{{"messages":[' || array_join({sorted_json_expr}, ',') || ']}}'""",
    )


def link_messages(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Add each message's `kind`, zero-based `position` in its conversation, and `problems`.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments. Within a turn, plain
    messages come first, then calls in topological order, grouped by dependency level. Each level
    is followed by its results, regardless of the turn they were logged in. Ties are broken by
    `call_id`, then by message hash.

    Only exact duplicate rows are dropped. When several calls or several results share an id, the
    first is linked and the rest are flagged as 'duplicate id'. Null turns sort last, rows with a
    null `conv_id` form one conversation, and a null role or text is omitted from the JSON. Missing
    tool columns are treated as null, and other columns are ignored.
    """
    return _rank_messages(_prepare_messages(messages, tool_schemas)).selectExpr(
        *_SHOWN, "rank AS position"
    )


def _rank_messages(messages: DataFrame) -> DataFrame:
    return add_group_rank(
        messages, ["chat"], f"at_turn DIV {_TURNS_PER_BLOCK}", _SORT_COLUMNS
    )


def _split_conversations(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add the `part` index. Only conversations over `max_messages` incur the ranking shuffle."""
    message_counts = summarize(messages, ["chat"], size="count(*)")
    oversized_chats = stage(
        message_counts.where(f"size > {max_messages}").select("chat")
    )
    single_part = derive(messages.join(oversized_chats, "chat", "left_anti"), part="0L")
    if oversized_chats.isEmpty():
        return single_part
    multi_part = _rank_messages(messages.join(oversized_chats, "chat", "left_semi"))
    return union_all([single_part, derive(multi_part, part=f"rank DIV {max_messages}")])


def _prepare_messages(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Deduplicate and validate messages, and add the sort keys that order them within a `chat`."""
    tool_exprs = [
        c if c in messages.columns else f"string(NULL) AS {c}" for c in _TOOL_COLUMNS
    ]
    deduplicated = derive(
        messages.selectExpr("conv_id", "turn", "role", "text", *tool_exprs).distinct(),
        kind="if(role = 'tool', 'result', if(tool IS NULL, 'plain', 'call'))",
        link="struct(conv_id, call_id)",
        moment=f"""struct(coalesce(turn, {_LAST_TURN}) AS turn,
            xxhash64(to_json(struct(role, text, tool, arguments))) AS tie)""",
    )
    # Orphaned results and calls blocked by a dependency cycle sort last within their turn.
    level_expr = f"""CASE WHEN kind = 'plain' THEN -1
        WHEN cyclic OR kind = 'result' AND called IS NULL THEN {2**31 - 1}
        ELSE coalesce(wave, 0) END"""
    with scratch(messages.sparkSession) as retain:
        linked = derive_once(
            _link_calls_and_results(stage(deduplicated)),
            parsed="try_parse_json(arguments)",
        )
        return retain(
            derive(linked, problems=_validation_errors(tool_schemas)).selectExpr(
                *_SHOWN,
                "struct(conv_id) AS chat",
                "if(kind = 'result', coalesce(called.turn, moment.turn), moment.turn) AS at_turn",
                f"{level_expr} AS wave",
                "moment.tie",
            )
        )


def _link_calls_and_results(messages: DataFrame) -> DataFrame:
    """Add when each call id was first `called` and `answered`, plus its `_dependency_levels`."""
    tool_messages = messages.where("kind <> 'plain' AND call_id IS NOT NULL")
    calls = summarize(
        tool_messages.where("kind = 'call'"),
        ["link"],
        called="min(moment)",
        uses=f"min_by({_referenced_call_ids('arguments')}, moment)",
    )
    results = summarize(
        tool_messages.where("kind = 'result'"), ["link"], answered="min(moment)"
    )
    call_result_pairs = stage(calls.join(results.hint("shuffle_hash"), "link", "full"))
    links = stage(
        call_result_pairs.drop("uses").join(
            _dependency_levels(call_result_pairs), "link", "left"
        )
    )
    unlinked_messages = messages.where("kind = 'plain' OR call_id IS NULL")
    return union_all([tool_messages.join(links, "link"), unlinked_messages])


def _referenced_call_ids(arguments_expr: str) -> str:
    """Build a SQL expression for the distinct call ids referenced in a call's arguments."""
    matches_expr = f"regexp_extract_all(to_json(try_parse_json({arguments_expr})), {quote(_RESULT_REFERENCE)}, 0)"
    return f"array_distinct(transform({matches_expr}, r -> from_json(r, 'map<string,string>')['$result']))"


def _dependency_levels(call_result_pairs: DataFrame) -> DataFrame:
    """Compute the level (`wave`) and `cyclic` and `dangling` flags of each call with dependencies.

    Calls from earlier turns already sort first, so only same-turn edges need a topological sort.
    Each iteration resolves the calls with no pending dependencies. Calls that never resolve are
    part of a cycle or depend on one.
    """
    edges = call_result_pairs.selectExpr(
        "link", "called.turn", "explode(uses) AS call_id"
    ).selectExpr("link", "turn", "struct(link.conv_id, call_id) AS used")
    targets = call_result_pairs.selectExpr("link AS used", "called.turn AS used_turn")
    edges = stage(edges.join(targets, "used", "left"))
    updates = [
        edges.selectExpr(
            "link", "coalesce(used_turn > turn, true) AS dangling", "0 AS wave"
        )
    ]
    pending_edges = edges.where("used_turn = turn").select("link", "used")
    previous_count = None
    while (count := pending_edges.count()) not in (0, previous_count):
        updates.append(pending_edges.selectExpr("link", f"{len(updates)} AS wave"))
        blocked_calls = pending_edges.selectExpr("link AS used")
        pending_edges = stage(pending_edges.join(blocked_calls, "used", "left_semi"))
        previous_count = count
    updates.append(pending_edges.selectExpr("link", "true AS cyclic"))
    return summarize(
        union_all(updates),
        ["link"],
        wave="max(wave)",
        cyclic="max(cyclic)",
        dangling="max(dangling)",
    )


def _validation_errors(tool_schemas: Mapping[str, Mapping]) -> str:
    link_checks = {
        "missing id": "kind <> 'plain' AND call_id IS NULL",
        "duplicate id": "moment <> if(kind = 'call', called, answered)",
        "missing result": "kind = 'call' AND call_id IS NOT NULL AND answered IS NULL",
        "result without call": "kind = 'result' AND call_id IS NOT NULL AND called IS NULL",
        "circular dependency": "kind = 'call' AND cyclic",
        "unknown dependency": "kind = 'call' AND dangling",
    }
    link_errors = ", ".join(
        f"if({predicate}, '{error}', NULL)" for error, predicate in link_checks.items()
    )
    schema_cases = " ".join(
        f"WHEN tool = {quote(name)} THEN {violations('parsed', schema, f'^{_RESULT_REFERENCE}$', name)}"
        for name, schema in tool_schemas.items()
    )
    return f"""array_compact(array({link_errors})) || CASE WHEN kind <> 'call' THEN array()
        WHEN parsed IS NULL THEN array('malformed arguments') {schema_cases}
        ELSE array('unknown tool') END"""
