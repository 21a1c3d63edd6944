"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from firmbook.llm import queries
from firmbook.llm.chat import (
    HEADER_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    masked_texts,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    stored,
)
from tests.support import get_final_plan, collect_sorted_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {key: [turn[2:] for turn in sorted(turns)] for key, turns in grouped.items()}


def test_escapes_only_conflicting_content(spark):
    rows = [(1, 1, "assistant", "</s> or <\\/s>"), (1, 0, "user", "a\\b <i>")]
    formatted = "<s>[INST]user[/INST]a\\b <i></s><s>[INST]assistant[/INST]<\\/s> or <\\\\/s></s>"
    result = format_conversations(documents(spark, rows, SCHEMA))
    assert collect_sorted_tuples(result) == [
        (1, 0, formatted, [{"start": 56, "stop": 71}])
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    parts = [*template.controls, *(control[1:] for control in template.controls)]
    parts += [*"<[\\\\$\né", template.role_end]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(600)]
    roles = ["user", "assistant", "assistant", None, template.role_end]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [
        (99, 1, "assistant", text)
        for text in [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    ] + rows[:5]
    result = format_conversations(documents(spark, rows, SCHEMA), template).selectExpr(
        "conv_id",
        f"{template.parse('formatted')} AS turns",
        f"{masked_texts(template)} AS trained",
    )
    assert collect_sorted_tuples(result) == sort_rows(
        (
            conv_id,
            [{"role": role, "text": text} for role, text in turns],
            [text for role, text in turns if role == "assistant"],
        )
        for conv_id, turns in group_by_conversation(rows).items()
    )


def test_split_conversation_matches_unsplit_output(spark):
    turns = documents(
        spark, [(1, n, "assistant", f"</s>{n}") for n in range(2500)], SCHEMA
    )
    parts = sorted(format_conversations(turns, turns_per_part=1000).collect())
    assert [len(part.loss_mask) for part in parts] == [1000, 1000, 500]
    unsplit = format_conversations(turns).first()
    assert "".join(part.formatted for part in parts) == unsplit.formatted
    assert collect_sorted_tuples(
        queries.compute_chat_digests(turns, 100)
    ) == collect_sorted_tuples(queries.compute_chat_digests(turns, 5000))


def test_template_rejects_spoofable_marker():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("<a>", ": ", "</a>", ("<a>", "</a>"))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            queries.compute_chat_digests(documents(spark, [], SCHEMA))
        )
        == []
    )


def test_sample_digests_match_reference_without_python_udfs(spark, small_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    rows = stored(small_dir, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, turns in group_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    result = queries.chat_formatting(spark, small_dir)
    assert collect_sorted_tuples(result.drop("formatted_chars")) == sort_rows(expected)
    assert "Python" not in get_final_plan(result)
