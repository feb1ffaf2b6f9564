"""Tests for chat example formatting and round-trip parsing. All turns are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql.functions import col

from dugout.llm.chat import (
    CONTROL_STRINGS,
    conversation_digests,
    escape,
    expand_examples,
    loss_text,
    parse_turns,
    expand_examples_by_size,
)
from tests.llm.corpus import LONG_TEXT, documents
from tests.support import get_executed_plan, values

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_creates_one_example_per_reply_with_full_context(spark):
    messages = [
        ("system", "Brief."),
        ("user", "Hi 🧤"),
        ("assistant", "a[0]"),
        ("user", "</s>"),
        ("assistant", "[INST]"),
    ]
    turns_df = documents(
        spark,
        [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "Bye")])][::-1],
        SCHEMA,
    )
    first_example = "<s>[SYS]Brief.[/SYS][INST]Hi 🧤[/INST]a[0]</s>"
    examples = values(
        expand_examples(turns_df), "example", "text", "loss_start", "loss_end"
    )
    assert [(n, text, text[start:end]) for n, text, start, end in examples] == [
        (0, first_example, "a[0]"),
        (1, first_example + r"[INST]<\/s>[/INST][\INST]</s>", r"[\INST]"),
    ]
    with_eos_df = expand_examples(turns_df, train_end_mark=True).select(
        loss_text().alias("loss")
    )
    assert values(with_eos_df, "loss") == ["[INST]</s>", "a[0]</s>"]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"[<\\" * 5,
        *"$1 \n\ré🧤]",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)]
    roles = [
        rng.choice(["user", "assistant", "assistant", "system", rng.choice(texts)])
        for _ in texts
    ]
    turns_df = documents(
        spark, [(n // 30, n, *turn) for n, turn in enumerate(zip(roles, texts))], SCHEMA
    )
    escaped = values(turns_df.select(escape(col("text")).alias("text")), "text")
    assert not any(control in text for text in escaped for control in CONTROL_STRINGS)

    examples_df = expand_examples(turns_df, examples_per_task=4).orderBy(
        "conv_id", "example"
    )
    parsed_rows = examples_df.select(parse_turns(col("text")), loss_text()).collect()
    reply_indices = [n for n, role in enumerate(roles) if role == "assistant"]
    assert parsed_rows == [
        (list(zip(roles, texts))[n // 30 * 30 : n + 1], texts[n]) for n in reply_indices
    ]


def test_conversation_digests_handle_edge_cases(spark):
    conversations = {
        1: [(0, "user", "never answered")],
        2: [
            (0, "assistant", None),
            (1, None, "no role"),
            (2, "assistant", LONG_TEXT),
            (None, "user", "no number"),
        ],
        3: [
            (4, "assistant", "a"),
            (4, "assistant", "b"),
            (4, "assistant", "b"),
            (4, "user", ""),
        ],
        None: [(0, "user", "whose?"), (1, "assistant", "é")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        expected.append((conv_id, len(turns), len(assistant_text), *digests))
    digests = conversation_digests(
        expand_examples(documents(spark, rows, SCHEMA), keep_unanswered=True)
    )
    assert (
        values(
            digests, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
        )
        == expected
    )
    assert values(digests.filter("conv_id = 1"), "formatted_chars") == [
        len("<s>[INST]never answered[/INST]")
    ]


def test_only_long_conversations_are_reshuffled(spark):
    rows = [
        (num_replies, n, "assistant", f"reply {n}")
        for num_replies in (1, 4, 5, 9)
        for n in range(num_replies)
    ]
    turns_df = documents(spark, rows, SCHEMA)
    short_df, long_df = map(
        conversation_digests, expand_examples_by_size(turns_df, examples_per_task=4)
    )
    assert get_executed_plan(short_df).count("Exchange") == 1
    assert values(short_df, "conv_id", "n_examples") == [(1, 1), (4, 4)]
    assert values(long_df, "conv_id", "n_examples") == [(5, 5), (9, 9)]
    assert sorted(short_df.union(long_df).collect()) == sorted(
        conversation_digests(expand_examples(turns_df)).collect()
    )


def test_handles_empty_input(spark):
    assert not conversation_digests(
        expand_examples(documents(spark, [], SCHEMA), keep_unanswered=True)
    ).collect()
