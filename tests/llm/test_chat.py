"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, with_conflicting_columns
from tillscope.llm.chat import INSTRUCTION_TEMPLATE, TurnFormat, format_conversations
from tillscope.llm.conversation_digests import conversation_digests
from tillscope.sources.tables import create_literal_table

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def make_turns_df(spark, rows):
    return create_literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_segments_and_loss_flags_match_template(spark):
    rows = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 1, "user", "[INST]?"),
        (1, 0, "system", None),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.formatted == r"<s><<SYS>><</SYS>>[INST][\INST]?[/INST][REPLY]a\\b<\/s></s>"
    )
    assert [text for text, loss in row.segments if loss] == [r"a\\b<\/s>"]
    assert (row.n_turns, row.state, row.valid, row.complete) == (
        3,
        "answered",
        True,
        True,
    )

    roles = {
        **INSTRUCTION_TEMPLATE.roles,
        "assistant": TurnFormat("{bot}", "{end}", True, True),
    }
    custom_df = format_conversations(
        make_turns_df(spark, rows), replace(INSTRUCTION_TEMPLATE, roles=roles)
    )
    assert [text for text, loss in custom_df.first().segments if loss] == [
        r"a\\b</s>",
        "{end}",
    ]


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_state_machine_validates_full_conversation_for_any_part_size(
    spark, turns_per_part
):
    role_sequences = [
        "u",
        "ua",
        "sua",
        "su",
        "a",
        "uua",
        "uas",
        "uata",
        "u?",
        "ua" * 40,
        "ua" * 40 + "a",
    ]
    rows = [
        (n, k, ROLES[c], "x")
        for n, sequence in enumerate(role_sequences)
        for k, c in enumerate(sequence)
    ]
    parts = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    ).collect()
    for conv_id, sequence in enumerate(role_sequences):
        conv_parts = sorted(part for part in parts if part.conv_id == conv_id)
        expected_flags = tuple(
            bool(re.fullmatch(pattern, sequence))
            for pattern in ("s?(ua)*u?", "s?(ua)+")
        )
        assert {(part.valid, part.complete) for part in conv_parts} == {expected_flags}
        assert [part.part for part in conv_parts] == list(range(conv_parts[0].n_parts))
        assert max(part.n_turns for part in conv_parts) <= turns_per_part
        assert "".join(part.formatted for part in conv_parts).count("<s>") == 1


def test_tracks_state_per_part_in_long_conversations_with_sparse_turn_numbers(spark):
    role_sequences = {
        None: "s" + "ua" * 600,
        1: "ua" * 530 + "a" + "ua" * 20,
        2: "ua" * 16 + "u",
        3: "u",
    }
    rows = [
        (conv_id, position * 1_000_000, ROLES[role], "x")
        for conv_id, sequence in role_sequences.items()
        for position, role in enumerate(sequence)
    ]
    expected = []
    for conv_id, sequence in role_sequences.items():
        state = "start"
        for position, role in enumerate(sequence):
            state = INSTRUCTION_TEMPLATE.transitions.get(state, {}).get(
                ROLES[role], "rejected"
            )
            expected.append((conv_id, position, len(sequence), state, conv_id != 1))
    parts = format_conversations(make_turns_df(spark, rows))
    assert to_multiset(
        parts.select("conv_id", "part", "n_parts", "state", "valid")
    ) == to_multiset(expected)


@pytest.mark.parametrize("turns_per_part", [4, 1024])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        *"\\<>[]/s$\n é🙂",
        "INST",
        "SYS",
        "\\\\",
    ]
    roles = [*ROLES.values(), "user", "assistant", "[TEXT]\\"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(600)
    ]
    choices = [[None, *range(60)], [None, *range(-3, 30)], roles]
    rows = [
        (*map(rng.choice, choices), text)
        for text in [*adversarial_texts, *EDGE_CASE_TEXTS]
    ]
    rows += rows[:30]
    turns = with_conflicting_columns(
        make_turns_df(spark, rows), "turns", "part", "segments"
    )
    digests = conversation_digests(
        format_conversations(turns, turns_per_part=turns_per_part)
    )
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(
        expected_digests(rows)
    )


def test_splits_turns_with_duplicate_or_null_numbers_into_parts(
    spark, without_broadcasts
):
    rows = [(None, None, "assistant", str(n % 7)) for n in range(50)]
    rows += [
        *[(1, 0, "user", "again")] * 25,
        (1, 1, "assistant", "yes"),
        (2, 0, "user", ""),
    ]
    parts = format_conversations(make_turns_df(spark, rows), turns_per_part=10)
    expected_sizes = [*[(None, 10)] * 5, (1, 10), (1, 10), (1, 6), (2, 1)]
    assert to_multiset(parts.select("conv_id", "n_turns")) == to_multiset(
        expected_sizes
    )
    assert to_multiset(
        conversation_digests(parts).drop("formatted_chars")
    ) == to_multiset(expected_digests(rows))


def test_empty_table(spark):
    assert (
        conversation_digests(format_conversations(make_turns_df(spark, []))).count()
        == 0
    )


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "[INST]"},
        {"begin": "INST"},
        {"begin": "]]x"},
        {"begin": "<\\>"},
        {"final_states": ("unknown",)},
    ],
)
def test_rejects_ambiguous_or_invalid_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
