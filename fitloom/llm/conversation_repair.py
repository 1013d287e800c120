"""Repair conversations to an optional system message, then alternating user/assistant turns ending with the assistant.

Fault detection and edits run in Spark. The Python planner receives only outlines (a few characters per message) and
computes the minimum-cost edits once per distinct outline. Long conversations are split into bounded-size blocks, whose
optimal paths are merged by tree aggregation to find each block's start and end states. The resulting edits do not
depend on the block boundaries.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from fitloom.llm import edit_paths
from fitloom.llm.edit_paths import CLOSED, EMPTY, END, ROLE_INITIALS, EditCosts, Move
from fitloom.llm.joins import salted_join
from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.bounded import join_lookup, collect_single_row
from fitloom.runtime.storage import materialize

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

# Per-message overhead added to the block size, which also bounds the number of messages per block.
MESSAGE_CHARS = 1024

# Maximum number of blocks, or block groups, merged into one row at each level of the tree aggregation.
FAN_IN = 256

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_BLOCK_KEYS = ["conversation", "block"]
_STEP_SCHEMA = "array<struct<source: int, target: int, cost: bigint, digits: string>>"
_PLAN_SCHEMA = (
    "array<struct<edit: string, cost: bigint, message: int, role: string, turn: int>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Minimum-cost repairs as `edits` arrays: one per unsplit conversation in `whole`, and one per block in `cut`."""

    whole: DataFrame
    cut: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per edit, with a zero-based `step` within each `conv_id`.

        `edit` is K (keep), R (reassign role), D (delete) or I (insert an empty message), and has a `cost`. `turn`,
        `role`, `text` and `fault` describe the original message. `gaps` counts the turn numbers missing immediately
        before it, and `illegal` flags an invalid role transition from the previous message. `new_turn` and `new_role`
        are null for deleted messages.
        """
        return self.whole.unionByName(self.cut).select("conv_id", F.inline("edits"))

    def messages(self) -> DataFrame:
        """Return the repaired messages as `conv_id`, `turn` (consecutive from 0), `role` and `text`."""
        retained = self.edits().where(F.col("edit") != "D")
        return retained.select(
            "conv_id",
            F.col("new_turn").alias("turn"),
            F.col("new_role").alias("role"),
            "text",
        )

    def report(self) -> DataFrame:
        """Return fault counts, the total `cost`, the edit sequence (`audit`) and a digest for each `conv_id`.

        `repaired_sha256` is the hash of the repaired `role:text` lines. SHA-256 must be computed sequentially, so the
        blocks of a split conversation are streamed through a single task, one at a time.
        """
        unsplit_reports = _summarize_blocks(self.whole).withColumn(
            "repaired_sha256", F.sha2("transcript", 256)
        )
        unsplit_reports = unsplit_reports.select(
            "conv_id", *COUNTS, "audit", "repaired_sha256"
        )
        schema = unsplit_reports.schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = chain.from_iterable(batch.to_pylist() for batch in batches)
            reports = (
                _merge_block_reports(conv_id, group)
                for conv_id, group in groupby(blocks, itemgetter("conv_id"))
            )
            return (
                pa.RecordBatch.from_pylist(rows, arrow_schema)
                for rows in batched(reports, 64)
            )

        sorted_blocks = (
            _summarize_blocks(self.cut)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "block")
        )
        return unsplit_reports.unionByName(
            sorted_blocks.mapInArrow(merge_partition, schema)
        )


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), block_chars: int = 1 << 20
) -> RepairResult:
    """Find the minimum-cost repair for each conversation (`conv_id`, `turn`, `role`, `text`).

    Roles are matched on their first character. A message's fault is the first that applies: `blank`, `duplicate` (same
    role and text as an earlier message) or `truncated` (ends mid-sentence). Blank and duplicate messages are always
    deleted. Cost ties are broken by ASCII order of the audit string. Deleting every message is a valid repair.
    `block_chars` limits row size and does not affect the result.

    Messages are sorted by turn (nulls first), then role and text. A null role or text is treated as empty, and null
    `conv_id`s as one conversation. Repeated rows count as duplicates. Long texts are never split or truncated. Other
    columns are ignored, regardless of name. Empty input produces empty output.
    """
    content_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    rows = messages.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *content_cols,
    )
    sizes = rows.groupBy("conversation").agg(F.sum(_size()).alias("size"))
    long_convs = materialize(
        sizes.where(F.col("size") > block_chars).withColumn("is_long", F.lit(True))
    )
    max_size = collect_single_row(long_convs.agg(F.max("size").alias("size")))["size"]
    if not max_size:
        repairs = _apply_edits(_plan_whole_conversations(rows, costs))
        return RepairResult(repairs, repairs.limit(0))
    flagged = join_lookup(rows, long_convs, "conversation", frequency="size")
    blocks = _split_into_blocks(
        flagged.where("is_long").select(rows.columns), block_chars
    )
    block_plans = _plan_blocks(blocks, max_size // block_chars, costs)
    return RepairResult(
        _apply_edits(
            _plan_whole_conversations(flagged.where(F.isnull("is_long")), costs)
        ),
        _apply_edits(block_plans),
    )


def _size() -> Column:
    return (F.length("text") + F.length("role")).cast("long") + MESSAGE_CHARS


def _plan_whole_conversations(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute an edit plan for each conversation, treating it as a single block."""
    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = rows.groupBy("conversation").agg(sorted_messages.alias("messages"))
    grouped = grouped.withColumn(
        "said", F.transform("messages", lambda message: message.dropFields("turn"))
    )

    def flag_duplicate(message: Column, index: Column) -> Column:
        return message.withField(
            "repeated", F.array_position("said", F.col("said")[index]) <= index
        )

    single_block_cols = {
        "messages": F.transform("messages", flag_duplicate),
        "before": F.lit(None).cast("struct<turn: bigint, role: string>"),
        "is_last": F.lit(True),
        **dict.fromkeys(
            ("block", "steps_before", "turns_before"), F.lit(0).cast("long")
        ),
    }
    return _detect_faults(grouped.withColumns(single_block_cols)).withColumn(
        "plan", _plan_edits(F.lit(EMPTY), F.lit(CLOSED), costs)
    )


def _split_into_blocks(rows: DataFrame, block_chars: int) -> DataFrame:
    """Split long conversations into blocks and detect faults. Each task holds only a range of a conversation."""
    with_row_id = materialize(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    sort_cols = [F.col(name) for name in ("turn", "role", "text", "serial")]
    with_totals = with_running_totals(
        with_row_id,
        sort_cols,
        {"place": F.lit(1), "reached": _size()},
        ["conversation"],
    )
    indexed = materialize(with_totals.withColumn("digest", F.sha2("text", 256)))

    dedup_keys = ["conversation", "role", "digest"]
    first_occurrences = indexed.groupBy(dedup_keys).agg(
        F.min("place").alias("first_said")
    )
    message = F.struct(
        "turn", "role", "text", (F.col("place") > F.col("first_said")).alias("repeated")
    )
    block = F.floor((F.col("reached") - _size()) / block_chars).alias("block")
    blocks = (
        salted_join(indexed, first_occurrences, dedup_keys, F.col("place"))
        .groupBy("conversation", block)
        .agg(
            F.sort_array(F.collect_list(message)).alias("messages"),
            (F.min("place") - 1).alias("place"),
            F.bool_or(F.col("place") == F.col("place_total")).alias("is_last"),
        )
    )
    predecessors = indexed.select(
        "conversation", "place", F.struct("turn", "role").alias("before")
    )
    return materialize(
        _detect_faults(blocks.join(predecessors, ["conversation", "place"], "left"))
    )


def _detect_faults(blocks: DataFrame) -> DataFrame:
    """Add `fault`, `gaps` and `illegal` fields to each message, and an `outline` column to each block."""

    def annotate_message(message: Column, index: Column) -> Column:
        prev_turn, prev_role = (
            F.when(index > 0, F.get("messages", index - 1)[name]).otherwise(
                F.col("before")[name]
            )
            for name in ("turn", "role")
        )
        last_char = F.right(F.rtrim(message.text, F.lit(_WHITE_SPACE)), F.lit(1))
        fault = F.when(last_char == "", "blank").when(message.repeated, "duplicate")
        transition = F.concat(_first_char(prev_role), _first_char(message.role))
        return F.struct(
            *[message[name].alias(name) for name in ("turn", "role", "text")],
            fault.when(~last_char.isin(*_SENTENCE_ENDS), "truncated").alias("fault"),
            F.greatest(message.turn - prev_turn - 1, F.lit(0)).alias("gaps"),
            F.coalesce(~transition.isin(*_VALID_ROLE_TRANSITIONS), F.lit(False)).alias(
                "illegal"
            ),
        )

    def encode_message(message: Column) -> Column:
        role = F.when(
            _first_char(message.role).isin(*ROLE_INITIALS), _first_char(message.role)
        ).otherwise("?")
        return F.concat_ws("", role, _first_char(message.fault))

    outline = F.concat_ws(
        " ", F.transform("messages", encode_message), F.when(F.col("is_last"), END)
    )
    return blocks.withColumn(
        "messages", F.transform("messages", annotate_message)
    ).withColumn("outline", outline)


def _plan_blocks(blocks: DataFrame, last_block: int, costs: EditCosts) -> DataFrame:
    """Add each block's edit `plan` and its step and turn offsets within the conversation."""
    compose_udf = _make_row_udf(
        lambda outline: edit_paths.compose_steps(
            edit_paths.build_outline_steps(outline, costs)
        ),
        _STEP_SCHEMA,
    )
    outlines = blocks.select(*_BLOCK_KEYS, "outline")
    boundaries = _find_boundary_states(
        outlines.withColumn("step", compose_udf("outline")), last_block
    )
    plans = materialize(
        outlines.join(boundaries, _BLOCK_KEYS).select(
            *_BLOCK_KEYS,
            _plan_edits(boundaries.start, boundaries.end, costs).alias("plan"),
        )
    )
    increments = {
        "steps": F.size("plan"),
        "turns": F.size(F.array_remove("plan.edit", "D")),
    }
    with_totals = with_running_totals(
        plans,
        [F.col("block")],
        increments,
        ["conversation"],
        F.floor(F.col("block") / FAN_IN),
    )
    offsets = {
        f"{name}_before": F.col(name) - increment
        for name, increment in increments.items()
    }
    return blocks.join(with_totals.withColumns(offsets), _BLOCK_KEYS)


def _find_boundary_states(block_steps: DataFrame, last_block: int) -> DataFrame:
    """Find each block's `start` and `end` states on its conversation's optimal path, using the `step` column."""
    if not last_block:
        return block_steps.select(
            *_BLOCK_KEYS, F.lit(EMPTY).alias("start"), F.lit(CLOSED).alias("end")
        )

    def parse_steps(members: list[dict]) -> list[edit_paths.Step]:
        return [[Move(**move) for move in member["step"]] for member in members]

    compose_udf = _make_row_udf(
        lambda members: edit_paths.compose_steps(parse_steps(members)), _STEP_SCHEMA
    )
    boundaries_udf = _make_row_udf(
        lambda members, *endpoints: edit_paths.find_boundary_states(
            parse_steps(members), *endpoints
        ),
        "array<int>",
    )
    grouped = block_steps.groupBy(
        "conversation", F.floor(F.col("block") / FAN_IN).alias("block")
    )
    groups = materialize(
        grouped.agg(
            F.sort_array(F.collect_list(F.struct("block", "step"))).alias("members")
        )
    )
    with_endpoints = groups.join(
        _find_boundary_states(
            groups.withColumn("step", compose_udf("members")), last_block // FAN_IN
        ),
        _BLOCK_KEYS,
    )
    with_states = with_endpoints.select(
        "conversation",
        "members.block",
        boundaries_udf("members", "start", "end").alias("states"),
    )
    members = with_states.select(
        "conversation", "states", F.posexplode("block").alias("place", "block")
    )
    start, end = (F.get("states", F.col("place") + offset) for offset in (0, 1))
    return members.select(*_BLOCK_KEYS, start.alias("start"), end.alias("end"))


def _plan_edits(start_state: Column, end_state: Column, costs: EditCosts) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    @F.arrow_udf(_PLAN_SCHEMA)
    def plan(*batch: pa.Array) -> pa.Array:
        unique_args = {}
        indices = [
            unique_args.setdefault(args, len(unique_args))
            for args in zip(*[values.to_pylist() for values in batch])
        ]
        return pa.array(
            [edit_paths.find_best_edits(*args, costs) for args in unique_args],
            arrow_type,
        ).take(indices)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it when pushing down a filter on the edits.
    return plan.asNondeterministic()("outline", start_state, end_state)


def _apply_edits(block_plans: DataFrame) -> DataFrame:
    def apply_step(step: Column, index: Column) -> Column:
        message = F.get("messages", step.message)
        is_retained = step.edit != "D"
        fields = {
            "step": F.col("steps_before") + index,
            "edit": step.edit,
            "cost": step.cost,
            "turn": message.turn,
            "role": message.role,
            "text": F.coalesce(message.text, F.lit("")),
            "fault": message.fault,
            "gaps": F.coalesce(message.gaps, F.lit(0)),
            "illegal": F.coalesce(message.illegal, F.lit(False)),
            "new_turn": F.when(is_retained, F.col("turns_before") + step.turn),
            "new_role": F.when(is_retained, F.coalesce(step.role, message.role)),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return block_plans.select(
        "conversation.conv_id", "block", F.transform("plan", apply_step).alias("edits")
    )


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    def sum_metric(name: str) -> Column:
        def add(acc: Column, edit: Column) -> Column:
            return acc + (
                edit.fault.eqNullSafe(name) if name in FAULTS else edit[name]
            ).cast("long")

        return F.aggregate("edits", F.lit(0).cast("long"), add).alias(name)

    lines = F.transform(
        "edits", lambda edit: F.concat(edit.new_role, F.lit(":"), edit.text)
    )
    text_cols = F.array_join("edits.edit", "").alias("audit"), F.array_join(
        lines, "\n"
    ).cast("binary").alias("transcript")
    return blocks.select("conv_id", "block", *map(sum_metric, COUNTS), *text_cols)


def _merge_block_reports(conv_id: object, blocks: Iterator[dict]) -> dict:
    counts, audits = dict.fromkeys(COUNTS, 0), []
    digest, separator = hashlib.sha256(), b""
    for block in blocks:
        counts = {name: count + block[name] for name, count in counts.items()}
        audits.append(block["audit"])
        if block["transcript"]:
            digest.update(separator + block["transcript"])
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF. Intended for rows that each represent an entire block."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_to_batch(*batch: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *[values.to_pylist() for values in batch]), arrow_type
        )

    return apply_to_batch


def _first_char(text: Column) -> Column:
    return F.substring(text, 1, 1)
