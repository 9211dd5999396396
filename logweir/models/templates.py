"""Log template mining.

A message's shape is the message with numbers, ids and stack frames masked. Shapes with the same
punctuation and spacing (layout) are compared token by token. A template's constant tokens occur
at the same position in all its shapes, while each value of a parameter slot occurs in only a few.
A token is therefore treated as a slot if its positional frequency is much lower than that of the
other tokens in its shape. Frequencies count distinct shapes rather than logs, so that a very
common parameter value is not mistaken for a constant.

A second pass applies the same rule to the output of the first. It catches values whose frequency
was inflated by the many shapes of another template or another slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.events import ERROR_COUNT
from logweir.functions.text import one_of, quote
from logweir.operators.frames import derive, materialize, summarize

PLACEHOLDER = "<*>"

# A token is a slot when its shape's median token frequency is more than this multiple of its own.
RARE_TOKEN_THRESHOLD = 2

_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_STACK_FRAMES = r"(?:\r?\n[ \t]++at [^\n]*+)++"
_NUMBER_OR_ID = rf"(?<!{_ALPHANUMERIC})(?:[\p{{L}}\p{{M}}]*+\p{{N}}{_ALPHANUMERIC}*+|[a-f]{{6,}}+(?!{_ALPHANUMERIC}))"
_TOKEN = quote(f"{_STACK_FRAMES}|{_ALPHANUMERIC}++")

# Each mask is itself a token, so token positions line up between a message and its shape.
_FRAMES_MASK = "\n at 0"
_PLACEHOLDER_MASK = "0"
_MASKS = (_PLACEHOLDER_MASK, _FRAMES_MASK)


def _mask_message(message: str) -> str:
    """Build the SQL expression that masks a message and strips any trailing stack trace."""
    for pattern, mask in (
        (_STACK_FRAMES, _FRAMES_MASK),
        (rf"{_FRAMES_MASK}\z", ""),
        (_NUMBER_OR_ID, _PLACEHOLDER_MASK),
    ):
        message = f"regexp_replace({message}, {quote(pattern)}, {quote(mask)})"
    return message


def _id(shape: str) -> str:
    return f"unhex(md5({shape}))"


def _tokenize(shapes: DataFrame) -> DataFrame:
    """Split each shape into tokens (`words`) and the delimiters around them (`gaps`)."""
    return derive(
        shapes,
        words=f"regexp_extract_all(shape, {_TOKEN}, 0)",
        gaps=f"split(shape, {_TOKEN})",
    )


def _mask_rare_tokens(shapes: DataFrame) -> DataFrame:
    """Mask the rare tokens in each distinct `shape`, keyed by the input shape's `shape_id`."""
    tokens = (
        _tokenize(materialize(shapes.select("shape").distinct()))
        .transform(derive, shape_id=_id("shape"), layout="xxhash64(gaps)")
        .selectExpr(
            "shape_id",
            "layout",
            "posexplode_outer(arrays_zip(gaps, words)) AS (position, piece)",
        )
        .selectExpr(
            "shape_id", "layout", "position", "piece.gaps AS gap", "piece.words AS word"
        )
    )
    join_keys = ["layout", "position", "word"]
    is_unmasked = f"NOT {one_of('word', _MASKS)}"
    repeated_tokens = summarize(
        tokens.where(is_unmasked), join_keys, shapes="count(*)"
    ).where("shapes > 1")
    token_counts = derive(
        tokens.join(materialize(repeated_tokens), join_keys, "left"),
        shapes=f"if({is_unmasked}, coalesce(shapes, 1), NULL)",
    )
    tokens_by_shape = summarize(
        token_counts,
        ["shape_id"],
        pieces="sort_array(collect_list(struct(position, gap, word, shapes)))",
        typical="get(sort_array(collect_list(shapes)), int(count(shapes) div 2))",
    )
    segment_expr = f"concat_ws('', p.gap, if(p.shapes * {RARE_TOKEN_THRESHOLD} < typical, '{_PLACEHOLDER_MASK}', p.word))"
    shape_expr = f"array_join(transform(pieces, p -> {segment_expr}), '')"
    return tokens_by_shape.selectExpr("shape_id", f"{shape_expr} AS shape")


def learn_templates(logs: DataFrame) -> DataFrame:
    """Return one row per `shape_id` with its `template`, `layout` and slot positions (`slots`)."""
    first_pass = materialize(
        _mask_rare_tokens(derive(logs, shape=_mask_message("message")))
    )
    is_slot = one_of("word", _MASKS)
    segment_expr = f"concat_ws('', gap, if({is_slot}, '{PLACEHOLDER}', word))"
    templates = _tokenize(_mask_rare_tokens(first_pass)).selectExpr(
        "shape_id AS first_id",
        f"array_join(zip_with(gaps, words, (gap, word) -> {segment_expr}), '') AS template",
        "xxhash64(gaps) AS layout",
        f"array_compact(transform(words, (word, i) -> if({is_slot}, i, NULL))) AS slots",
    )
    shapes = first_pass.selectExpr("shape_id", f"{_id('shape')} AS first_id")
    return shapes.join(materialize(templates), "first_id").drop("first_id")


def extend_templates(templates: DataFrame, logs: DataFrame) -> DataFrame:
    """Return `templates` plus a row for each new shape in `logs` that matches a stored template.

    A shape matches if it has the template's layout and all its constant tokens. If several
    templates match, the one with the fewest slots is chosen.
    """
    shapes = logs.selectExpr(f"{_mask_message('message')} AS shape").distinct()
    new_shapes = derive(shapes, shape_id=_id("shape")).join(
        templates, "shape_id", "left_anti"
    )
    slot_sets = materialize(templates.select("layout", "slots").distinct())
    tokens_expr = f"transform(words, (word, i) -> if(array_contains(slots, i), '{PLACEHOLDER}', word))"
    template_expr = f"array_join(zip_with(gaps, {tokens_expr}, (gap, word) -> concat_ws('', gap, word)), '')"
    candidates = derive(_tokenize(new_shapes), layout="xxhash64(gaps)").join(
        slot_sets, "layout"
    )
    known_templates = materialize(templates.select("template").distinct())
    matches = derive(candidates, template=template_expr).join(
        known_templates, "template"
    )
    best_match = (
        "min_by(struct(template, layout, slots), struct(size(slots), template))"
    )
    return templates.unionByName(
        summarize(matches, ["shape_id"], best=best_match).select("shape_id", "best.*")
    )


def assign_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each log's `template_id`, `template`, slot `parameters` and `stack_trace`.

    The full message can be reconstructed from these columns. `templates` is the stored output of
    `learn_templates`, or of `extend_templates` for later logs. Logs with an unknown shape get a
    null template.
    """
    last_token = "get(words, size(words) - 1)"
    ends_with_stack_trace = (
        f"contains({last_token}, '\\n') AND endswith(message, {last_token})"
    )
    return (
        derive(logs, shape_id=_id(_mask_message("message")))
        .join(templates, "shape_id", "left")
        .transform(derive, words=f"regexp_extract_all(message, {_TOKEN}, 0)")
        .selectExpr(
            *logs.columns,
            "left(md5(template), 16) AS template_id",
            "template",
            "transform(slots, i -> get(words, i)) AS parameters",
            f"if({ends_with_stack_trace}, {last_token}, '') AS stack_trace",
        )
    )


def catalog(templated_logs: DataFrame) -> DataFrame:
    """Summarize `assign_templates` output per template: counts and first/last ingestion times."""
    return summarize(
        templated_logs,
        ["template_id", "template"],
        logs="count(*)",
        errors=ERROR_COUNT,
        services="count(DISTINCT service)",
        first_seen="min(ingested_at)",
        last_seen="max(ingested_at)",
    )
