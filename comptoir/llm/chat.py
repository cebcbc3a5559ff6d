"""Rebuild conversations from a chat service's event log and render them as training text.

An event has ``conv_id``, ``seq`` (its log sequence number), ``kind``, ``role``, ``text``, and the
``turn`` and ``message_id`` of the message it applies to. Only Spark SQL functions are used.

Conversations are split into parts of ``TURNS_PER_PART`` turns, which spreads very long ones across
tasks and limits the turns per output row. The log is shuffled once, by conversation and part.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

TURNS_PER_PART = 256
# Event kinds that overwrite a message's text, and the kind that appends to it.
REPLACING_KINDS = ("message", "edit", "regenerate")
DELTA = "delta"
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    To prevent turn injection, roles and texts are escaped: a backslash is inserted after the first
    character of each marker or ``reserved`` string, and existing backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{_escape_regex(c[0])}(?={_escape_regex(c[1:])})" for c in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns with the original ``role`` and ``text``."""
        markers = map(_escape_regex, (self.turn_start, self.role_end, self.turn_end))
        turn_pattern = lit("(?s)" + "(.*?)".join(markers))
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Reconstruct the final state of each message from its events.

    Returns ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``. The text comes
    from the latest ``message``, ``edit`` or ``regenerate`` event, with subsequent deltas appended.
    The role is the latest non-null role. An event only affects its own message.

    Events are deduplicated, and ties on ``seq`` are ordered by text, with deltas last.
    A null ``seq`` sorts first, a null text or role defaults to empty, and a null id or turn is a
    valid grouping key. Events with a null or unknown kind are ignored, as are extra columns.
    """
    valid_events = events.filter(col("kind").isin(*REPLACING_KINDS, DELTA)).select(
        "conv_id",
        floor(col("turn") / TURNS_PER_PART).alias("part"),
        "turn",
        "message_id",
        coalesce(col("seq").cast("long"), lit(-(2**63))).alias("seq"),
        (col("kind") != DELTA).alias("replaces"),
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    replaces = col("replaces")
    fragment = struct("seq", "text")
    replaced_at = F.max(when(replaces, col("seq"))).over(
        Window.partitionBy(*_MESSAGE_KEY)
    )
    # Superseded deltas are never collected, so a group is no larger than the final message.
    is_current_delta = ~replaces & col("current")
    return (
        valid_events.repartition(*_PART_KEY)
        .withColumn("current", coalesce(col("seq") >= replaced_at, lit(True)))
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.max(when(isnotnull("role"), struct("seq", "role"))).alias("speaker"),
            F.max(when(replaces, fragment)).alias("opening"),
            sort_array(collect_set(when(is_current_delta, fragment))).alias("deltas"),
        )
        .select(
            *_MESSAGE_KEY,
            coalesce("speaker.role", lit("")).alias("role"),
            concat_ws("", "opening.text", "deltas.text").alias("text"),
        )
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render an event log as rows of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Concatenating parts in ascending order gives the full conversation. Turns are ordered by
    ``turn``, then ``message_id``, nulls first. ``loss_spans`` is the loss mask: the zero-based
    ``start`` and the ``length``, in code points of ``formatted``, of each text whose role is in
    ``loss_roles``. Texts are never truncated, and an empty log returns no rows.
    See :func:`reconstruct_messages`.
    """
    role = template.escape(col("role"))
    body = template.escape(col("text"))
    turns = reconstruct_messages(events).withColumns(
        {
            "head": concat(lit(template.turn_start), role, lit(template.role_end)),
            "body": body,
        }
    )
    turn_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "message_id")
    rendered = concat("head", "body", lit(template.turn_end))
    start = (
        F.sum(length(rendered)).over(turn_window)
        - len(template.turn_end)
        - length("body")
    )
    span = struct(col("start"), length("body").alias("length"))
    sorted_turns = sort_array(collect_list(struct("start", rendered.alias("text"))))
    loss_spans = collect_list(when(col("role").isin(*loss_roles), span))
    return (
        turns.withColumn("start", start.cast("int"))
        .groupBy(*_PART_KEY)
        .agg(
            array_join(sorted_turns["text"], "").alias("formatted"),
            sort_array(loss_spans).alias("loss_spans"),
        )
    )


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute checksums for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``, the SHA-256 of the newline-terminated roles and texts,
    the length and SHA-256 of the unescaped text under the loss mask, and the rendered length.
    Partial SHA-256 digests cannot be merged, so each conversation is collected into a single row.
    """
    formatted = col("formatted")
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescape(formatted.substr(span.start + 1, span.length)),
    )
    parsed_part = struct(
        "part",
        array_join(lines, "").alias("lines"),
        array_join(loss_texts, "").alias("loss"),
    )
    full_loss_text = array_join("read.loss", "")
    return (
        parts.withColumn("turns", template.parse(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length(formatted)).alias("formatted_chars"),
            sort_array(collect_list(parsed_part)).alias("read"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("read.lines", ""), 256).alias("turns_sha256"),
            length(full_loss_text).cast("long").alias("loss_chars"),
            sha2(full_loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
