"""Render conversations for training, with a verified lossless round trip.

Each conversation is rendered verbatim, parsed back and compared with its source. On a mismatch,
the turns that fail to round-trip individually are rendered at the next escape level and the check
is repeated. This prevents message text from injecting a turn and alters only conflicting turns.

Only built-in DataFrame functions are used. Ordering the turns takes one shuffle; all round-trip
checks run within a single expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.chat_template import INSTRUCT, ChatTemplate, EscapeLevel, bind_once
from cohortrisk.llm.conversations import Conversations

TURNS_PER_PART = 256

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _concat_turns(prefix: Column, rendered_turns: Column) -> Column:
    texts = F.transform(
        rendered_turns, lambda t: F.concat(t["before"], t["content"], t["after"])
    )
    return F.concat_ws("", prefix, texts)


def _render_reversible_turns(
    template: ChatTemplate, prefix: Column, turns: Column
) -> Column:
    """Render the turns, raising the escape level until the text parses back to exactly ``turns``."""

    def check_round_trip(rendered_turns: Column) -> Column:
        is_identical = template.parse(_concat_turns(prefix, rendered_turns)).eqNullSafe(
            turns
        )
        return F.struct(rendered_turns.alias("drafts"), is_identical.alias("identical"))

    def retry_with_escaping(attempt: Column, level: Column) -> Column:
        def escape_if_needed(turn: Column, rendered: Column) -> Column:
            parsed = template.parse(_concat_turns(F.lit(""), F.array(rendered)))
            return F.when(parsed == F.array(turn), rendered).otherwise(
                template.render(turn, level)
            )

        rendered_turns = F.zip_with(turns, attempt["drafts"], escape_if_needed)
        return F.when(attempt["identical"], attempt).otherwise(
            bind_once(rendered_turns, check_round_trip)
        )

    def unwrap_or_raise(attempt: Column) -> Column:
        error_message = F.format_string("Conversation %d does not read back", "conv_id")
        return F.when(attempt["identical"], attempt["drafts"]).otherwise(
            F.raise_error(error_message)
        )

    first_level, *later_levels = (F.lit(level.value) for level in EscapeLevel)
    verbatim_turns = F.transform(turns, lambda turn: template.render(turn, first_level))
    return F.aggregate(
        F.array(*later_levels),
        bind_once(verbatim_turns, check_round_trip),
        retry_with_escaping,
        unwrap_or_raise,
    )


def _loss_spans(prefix: Column, loss_roles: Sequence[str]) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def accumulate_spans(acc: Column, pair: Column) -> Column:
        rendered, spans = pair["drafts"], acc["spans"]
        start = acc["at"] + F.length(rendered["before"])
        end = start + F.length(rendered["content"])
        updated_spans = F.array_append(
            spans, F.struct(start.alias("start"), end.alias("end"))
        )
        is_loss_role = pair["turns"]["role"].isin(list(loss_roles))
        return make_state(
            end + F.length(rendered["after"]),
            F.when(is_loss_role, updated_spans).otherwise(spans),
        )

    initial_state = make_state(F.length(prefix), F.array().cast(_SPANS_SCHEMA))
    return F.aggregate(
        F.arrays_zip("turns", "drafts"), initial_state, accumulate_spans
    )["spans"]


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations as training text with loss spans.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_escaped``, ``text`` and ``loss_spans``, with one
    row per part of up to ``turns_per_part`` turns. Each part parses independently, and
    concatenating them by ``part`` (zero-based) gives the full conversation. Spans are code point
    ranges in ``text``, one for the content of each turn whose role is in ``loss_roles``, even if
    that content is empty. ``n_escaped`` counts the turns whose text had to be escaped.

    A null role or text is rendered as an empty string, and long texts are not truncated. Tied and
    duplicate rows are all rendered, in the order defined by ``conversations``. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")
    sorted_turns = F.sort_array(
        F.collect_list(F.expr("struct(depth, struct(role, text) AS turn)"))
    )
    prefix = F.when(F.col("part") == 0, template.begin).otherwise("")
    escaped_flags = F.zip_with(
        "turns", "drafts", lambda turn, rendered: turn["text"] != rendered["content"]
    )
    return (
        Conversations.of(conversations_df)
        .turns.groupBy("conv_id", F.expr(f"(depth - 1) DIV {turns_per_part} AS part"))
        .agg(sorted_turns["turn"].alias("turns"))
        .withColumn(
            "drafts", _render_reversible_turns(template, prefix, F.col("turns"))
        )
        .select(
            "conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            F.size(F.array_remove(escaped_flags, False)).alias("n_escaped"),
            _concat_turns(prefix, F.col("drafts")).alias("text"),
            _loss_spans(prefix, loss_roles).alias("loss_spans"),
        )
    )


def extract_loss_texts(template: ChatTemplate = INSTRUCT) -> Column:
    """Extract the unescaped text of each loss span from a ``format_conversations`` row."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform("loss_spans", extract_span_text)
