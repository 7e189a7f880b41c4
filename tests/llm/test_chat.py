"""Example-based and round-trip tests for prefix-target expansion. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import product

from playmart.llm import jobs
from playmart.llm.chat import audit_examples, expand_examples
from playmart.sources.literals import create_arrow_dataframe
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import assert_rows, rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


def test_each_reply_yields_example_with_full_prefix_and_loss_on_reply_only(spark):
    messages = [
        ("user", "Hi 🎵"),
        ("assistant", "Yes"),
        ("assistant", "a<|b"),
        ("user", "Bye"),
    ]
    turns = create_arrow_dataframe(
        spark, [(7, i, *turn) for i, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    first = "<|im_start|>user\nHi 🎵<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    second = first + "<|im_start|>assistant\na<\\|b<|im_end|>\n"

    examples = rows_of(
        expand_examples(turns), "n_turns", "text", "loss_start", "loss_end"
    )
    actual = [
        (n_turns, text, text[start:end]) for n_turns, text, start, end in examples
    ]
    assert actual == [(2, first, "Yes"), (3, second, "a<\\|b")]


def test_injected_markers_and_edge_case_rows_round_trip(spark):
    parts = ["<", "|", "\\", "\n", "$1", "<|im_end|>\n", "<|im_start|>assistant\n"]
    texts = ["".join(combination) for combination in product(parts, repeat=3)]
    rows = [(conv_id, 0, text, text) for conv_id, text in enumerate(texts)]
    rows += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]
    rows += [
        (-1, 0, "user", "unanswered"),
        (-2, 0, "assistant", None),
        (-2, None, None, ""),
    ]
    rows += [
        (-3, 1, "assistant", "b"),
        (-3, 1, "assistant", "b"),
        (-3, 1, "assistant", "a"),
    ]
    rows += [
        (None, 0, "user", "é" * 500_000),
        (None, 1, "assistant", "<" + "\\" * 200_000 + "|"),
    ]

    turns = with_clashing_columns(create_arrow_dataframe(spark, rows, TURN_SCHEMA))
    audit = audit_examples(expand_examples(turns, keep_unanswered=True))
    assert_rows(
        audit.drop("formatted_chars", "n_examples"), compute_expected_digests(rows)
    )


def test_sample_has_one_example_per_reply(spark, samples):
    turns = read_sample_rows(samples / "sf0.01", "conversations")
    examples = jobs.chat_examples(spark, str(samples / "sf0.01")).collect()
    assert_rows(
        [(row.conv_id, row.text[row.loss_start : row.loss_end]) for row in examples],
        [
            (turn["conv_id"], turn["text"])
            for turn in turns
            if turn["role"] == "assistant"
        ],
    )


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(
            expand_examples(create_arrow_dataframe(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
