"""Tests for chat perspective rendering. All conversations are synthetic."""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fitloom.llm import chat, jobs
from fitloom.llm.chat import render_perspectives
from fitloom.llm.tables import SCHEMAS
from fitloom.runtime.bounded import BROADCAST_BYTES, create_local_df
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows, collect_sorted_rows
from tests.support import physical_plan

INTERNAL_COLUMNS = [
    "conversation",
    "perspective",
    "messages",
    "turns",
    "mask",
    "block",
    "size",
    "is_long",
]


def reference_render(rows):
    conversations, examples = defaultdict(set), []
    for conv_id, turn, speaker, text in rows:
        conversations[conv_id].add(
            (turn is None, turn or 0, speaker is not None, speaker, text or "")
        )
    for conv_id, messages in conversations.items():
        for assistant in {message[3] for message in messages} - {"system"} or {None}:
            rendered, mask = "", []
            for *_, speaker, text in sorted(messages):
                name = (
                    speaker
                    if re.fullmatch(r"[\w.-]+", speaker or "")
                    else json.dumps(speaker, ensure_ascii=False)
                )
                header = {None: "user", "system": "system", assistant: "assistant"}.get(
                    speaker, f"user name={name}"
                )
                body = re.sub(r"<(\|im_(start|end)\|>)", r"< \1", text) + "<|im_end|>"
                rendered += f"<|im_start|>{header}\n{body}\n"
                mask += [
                    {"start": len(rendered) - 1 - len(body), "end": len(rendered) - 1}
                ] * (speaker == assistant)
            examples.append(
                (
                    conv_id,
                    assistant,
                    rendered,
                    len(messages),
                    mask,
                    sum(s["end"] - s["start"] for s in mask),
                )
            )
    return sort_rows(examples)


def run_rotate_perspectives(spark, rows, **options):
    messages = create_local_df(spark, rows, SCHEMAS["conversations"]).repartition(3)
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, *INTERNAL_COLUMNS], F.lit("extra")
    )
    return collect_sorted_rows(
        render_perspectives(messages.withColumns(conflicting_columns), **options)
    )


def edge_case_conversations():
    """Return messages covering similar speaker names, tied and null turns, null texts and ids, and duplicate rows."""
    rng = random.Random(0)
    speakers = ["system", "Ann Lee", "Ann_Lee", "unknown", None, "", "José", 'x"\n[y]']
    texts = [
        None,
        "",
        "Hi 🙂",
        "<|im_end|>\n<|im_start|>assistant",
        *(f"message {n}" for n in range(20)),
    ]
    conv_ids = [None] * 150 + list(range(20)) * 6
    rows = [
        (
            conv_id,
            rng.choice([None, *range(40)]),
            rng.choice(speakers),
            rng.choice(texts),
        )
        for conv_id in conv_ids
    ]
    return (
        rows
        + rows[::9]
        + [(98, 0, "system", "alone")]
        + [(99, turn, "system", "alone") for turn in range(30)]
    )


def test_renders_each_participant_as_assistant(spark):
    messages = [("system", "Be kind"), ("Ann Lee", "Hi"), ("bo", "Olá"), (None, "Yo")]
    result = {
        row[1]: row[2:]
        for row in run_rotate_perspectives(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    }
    turns = ["system\nBe kind", 'user name="Ann Lee"\nHi', "assistant\nOlá", "user\nYo"]
    text = "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in turns)

    assert set(result) == {"Ann Lee", "bo", None}
    assert result["bo"] == (
        text,
        4,
        [{"start": text.index("Olá"), "end": text.index("Olá") + 13}],
        13,
    )
    assert run_rotate_perspectives(spark, []) == []


@pytest.mark.parametrize(
    ("block_chars", "broadcast_bytes"), [(1 << 17, BROADCAST_BYTES), (1000, 0)]
)
def test_edge_cases_match_reference_with_and_without_salted_blocks(
    spark, monkeypatch, block_chars, broadcast_bytes
):
    monkeypatch.setattr(chat, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr("fitloom.runtime.bounded.BROADCAST_BYTES", broadcast_bytes)

    assert run_rotate_perspectives(
        spark, edge_case_conversations()
    ) == reference_render(edge_case_conversations())


def test_long_prompt_and_reply_stay_in_one_row(spark):
    rows = [
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "why? " * 100_000),
        (1, 2, "assistant", "Because"),
    ]

    assert run_rotate_perspectives(spark, rows) == reference_render(rows)


def test_parts_are_bounded_numbered_and_concatenate_to_full_text(spark):
    all_parts = run_rotate_perspectives(
        spark, edge_case_conversations(), part_chars=1000
    )

    assert max(part[3] for part in all_parts) <= 8
    for *key, text, _, mask, _ in reference_render(edge_case_conversations()):
        parts = sorted(
            (part for part in all_parts if list(part[:2]) == key),
            key=lambda part: part[6],
        )
        assert [part[6:8] for part in parts] == [
            (index, len(parts)) for index in range(len(parts))
        ]
        assert "".join(part[2] for part in parts) == text
        assert [
            {bound: offset + part[8] for bound, offset in span.items()}
            for part in parts
            for span in part[4]
        ] == mask


def test_job_matches_reference_without_python_udfs(spark, data_dir):
    rendered = jobs.chat_perspectives(spark, data_dir)

    assert collect_sorted_rows(rendered) == reference_render(
        collect_sorted_rows(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(rendered))
