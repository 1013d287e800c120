"""Render multi-party conversations as chat training examples, one per participant's perspective.

The participant takes the assistant role and other participants become named users. Only the participant's messages
contribute to the loss. Long conversations are rendered in blocks, distributed across tasks by block and participant,
and concatenated only after rendering. No Python code runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column, columns
from fitloom.llm.joins import salted_join
from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.bounded import join_lookup
from fitloom.runtime.storage import materialize

SYSTEM = "system"

# Approximate number of characters of a conversation that one task renders at a time.
BLOCK_CHARS = 1 << 17

# Per-message overhead added to the block size, which also bounds the number of messages per block.
MESSAGE_CHARS = 128

_PERSPECTIVE_KEYS = ["conversation", "perspective"]
_EXAMPLE_COLUMNS = [
    "conversation.conv_id",
    "perspective",
    "text",
    "n_turns",
    "mask",
    "n_masked_chars",
]
_BLOCKS_PER_WINDOW = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, a header line, the text, `closing` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers in the text by inserting a space, so speakers cannot inject fake turns."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def user_header(self, speaker: Column) -> Column:
        """Build the `user` header with the speaker's name, if any. Names that are not plain words are JSON-quoted."""
        quoted = F.btrim(F.to_json(F.array(speaker)), F.lit("[]"))
        name = F.when(speaker.rlike(r"^[\p{L}\p{N}_.-]+\z"), speaker).otherwise(quoted)
        return F.concat_ws(
            " name=", F.lit("user"), self.defused(F.when(speaker.isNotNull(), name))
        )


def render_perspectives(
    messages: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
) -> DataFrame:
    """Render each conversation (`conv_id`, `turn`, `speaker`, `text`) as one row per participant, without truncation.

    Output columns are `conv_id`, `perspective` (the participant), the rendered `text`, `n_turns`, the loss `mask` and
    `n_masked_chars`. The mask lists half-open character spans covering the participant's messages and closing markers.
    The `system` speaker keeps its role and is not a participant.

    For conversations too large for one row, set `part_chars` to split them at message boundaries into parts of roughly
    that size. This adds the columns `part` (zero-based), `n_parts` and `char_start`, the part's offset in the full
    text. Mask spans are relative to that offset. A row is a complete example only if `n_parts` is 1.

    Null text is treated as empty, a null speaker as an unnamed participant, and null `conv_id`s as one conversation.
    Messages are sorted by turn (nulls last), then speaker and text. Duplicate rows are rendered once. A system-only
    conversation has a null perspective and an empty mask. Other columns are ignored, regardless of name. Empty input
    produces empty output.
    """
    rows = messages.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        column(speaker).cast("string").alias("speaker"),
        template.defused(F.coalesce("text", F.lit(""))).alias("text"),
    )
    block_chars = part_chars or BLOCK_CHARS
    sizes = rows.groupBy("conversation").agg(F.sum(_size()).alias("size"))
    long_convs = materialize(
        sizes.filter(F.col("size") > block_chars).withColumn("is_long", F.lit(True))
    )
    flagged = join_lookup(rows, long_convs, "conversation", frequency="size")

    short_convs = (
        flagged.filter(F.isnull("is_long"))
        .groupBy("conversation")
        .agg(_collect_sorted_messages())
    )
    participant = F.explode_outer(
        F.array_remove(F.array_distinct("messages.speaker"), SYSTEM)
    )
    part_defaults = {"part": 0, "n_parts": 1, "char_start": 0} if part_chars else {}
    part_cols = {
        name: F.lit(value).cast("long") for name, value in part_defaults.items()
    }
    examples = (
        _render_messages(short_convs.withColumn("perspective", participant), template)
        .select(_EXAMPLE_COLUMNS)
        .withColumns(part_cols)
    )
    if long_convs.isEmpty():
        return examples
    parts = _render_parts(
        flagged.filter("is_long").select(rows.columns), template, block_chars
    )
    return examples.unionByName(
        (parts if part_chars else _concat_parts(parts)).select(
            *_EXAMPLE_COLUMNS, *part_cols
        )
    )


def _size() -> Column:
    return F.length("text").cast("long") + MESSAGE_CHARS


def _collect_sorted_messages() -> Column:
    return F.sort_array(
        F.collect_set(F.struct("unnumbered", "turn", "speaker", "text"))
    ).alias("messages")


def _render_parts(
    rows: DataFrame, template: ChatTemplate, block_chars: int
) -> DataFrame:
    """Render each conversation block once per participant, adding `part`, `n_parts` and `char_start`."""
    with_totals = with_running_totals(
        rows.distinct(),
        columns(rows.columns[1:]),
        {"reached": _size()},
        ["conversation"],
    )
    with_block = materialize(
        with_totals.withColumn(
            "block", F.floor((F.col("reached") - _size()) / block_chars)
        )
    )
    blocks = with_block.groupBy("conversation", "block").agg(_collect_sorted_messages())

    is_system = F.col("speaker").eqNullSafe(SYSTEM)
    last_block = F.max(F.floor(F.col("reached_total") / block_chars)).alias(
        "last_block"
    )
    participants = (
        with_block.filter(~is_system).groupBy("conversation", "speaker").agg(last_block)
    )
    system_only = (
        with_block.groupBy("conversation")
        .agg(last_block, F.bool_and(is_system).alias("silent"))
        .filter("silent")
    )
    perspectives = participants.unionByName(
        system_only.drop("silent"), allowMissingColumns=True
    ).toDF(*_PERSPECTIVE_KEYS, "last_block")
    perspective_blocks = perspectives.select(
        *_PERSPECTIVE_KEYS, F.explode(F.sequence(F.lit(0), "last_block")).alias("block")
    )
    joined = salted_join(
        perspective_blocks, blocks, ["conversation", "block"], F.col("perspective")
    ).dropna(subset="messages")

    increments = {"parts": F.lit(1), "chars": F.length("text")}
    window_id = F.floor(F.col("block") / _BLOCKS_PER_WINDOW)
    rendered = with_running_totals(
        materialize(_render_messages(joined, template)),
        [F.col("block")],
        increments,
        _PERSPECTIVE_KEYS,
        window_id,
    )
    offsets = {
        "part": F.col("parts") - 1,
        "char_start": F.col("chars") - F.length("text"),
    }
    return rendered.withColumns(offsets).withColumnRenamed("parts_total", "n_parts")


def _concat_parts(parts: DataFrame) -> DataFrame:
    def shift_span(span: Column) -> Column:
        return F.struct(
            *[
                (span[bound] + F.col("char_start")).cast("int").alias(bound)
                for bound in ("start", "end")
            ]
        )

    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct("part", "text", F.transform("mask", shift_span).alias("mask"))
        )
    )
    sums = [
        F.sum(name).cast("int").alias(name) for name in ("n_turns", "n_masked_chars")
    ]
    grouped = parts.groupBy(_PERSPECTIVE_KEYS).agg(sorted_parts.alias("parts"), *sums)
    return grouped.withColumns(
        {"text": F.array_join("parts.text", ""), "mask": F.flatten("parts.mask")}
    )


def _render_messages(perspectives: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace `messages` with the rendered text and loss mask for each row's `perspective`."""

    def render_turn(message: Column) -> Column:
        is_assistant = message.speaker.eqNullSafe(F.col("perspective"))
        role = F.when(is_assistant, "assistant").when(message.speaker == SYSTEM, SYSTEM)
        header = role.otherwise(template.user_header(message.speaker))
        text = F.concat(
            F.lit(template.opening),
            header,
            F.lit("\n"),
            message.text,
            F.lit(template.closing + "\n"),
        )
        return F.struct(
            text.alias("text"),
            F.when(is_assistant, F.length(message.text) + len(template.closing)).alias(
                "own"
            ),
        )

    turns = perspectives.withColumn(
        "turns", F.transform("messages", render_turn)
    ).withColumn("mask", _build_mask(F.col("turns")))
    output_cols = {
        "text": F.array_join("turns.text", ""),
        "n_turns": F.size("turns"),
        "n_masked_chars": F.aggregate(
            "mask", F.lit(0), lambda acc, span: acc + span.end - span.start
        ),
    }
    return turns.withColumns(output_cols).drop("messages", "turns")


def _build_mask(turns: Column) -> Column:
    """Build loss mask spans covering the last `own` characters before each assistant turn's trailing newline."""

    def add_turn(acc: Column, turn: Column) -> Column:
        end_offset = acc.reached + F.length(turn.text)
        span = F.struct(
            (end_offset - 1 - turn.own).alias("start"), (end_offset - 1).alias("end")
        )
        spans = F.when(turn.own.isNull(), acc.spans).otherwise(
            F.array_append(acc.spans, span)
        )
        return F.struct(end_offset.alias("reached"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("reached"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns, initial, add_turn, lambda acc: acc.spans)
