"""Tests for chat formatting. All turns are synthetic."""

from collections import Counter
from dataclasses import astuple
from hashlib import sha256
from itertools import compress
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pullscribe.llm.bpe import get_vocabulary_path
from pullscribe.llm.chat import (
    PART_BYTES,
    ChatFormat,
    ChatTemplate,
    compute_overlap_mask,
)
from pullscribe.llm.chat_audit import audit_conversations
from pullscribe.llm.queries import (
    CHAT_VOCABULARY,
    WORD_VOCABULARY,
    conversation_digests,
)
from pullscribe.llm.queries_sql import CONVERSATION_DIGESTS
from pullscribe.sources.scratch import materialize
from tests.llm.support import query_corpus_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *astuple(ChatTemplate()),
    "<|endoftext|>",
    *"\\< \n",
    "/turn>",
    "é😀",
    "ok",
    "$1",
]


@pytest.fixture(scope="module")
def chat() -> ChatFormat:
    return ChatFormat(get_vocabulary_path(CHAT_VOCABULARY))


def test_overlap_mask_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.cumsum([0, *rng.integers(1, 5, 200)])
    starts, ends = np.sort(rng.integers(0, bounds[-1], 120)).reshape(-1, 2).T
    expected = [
        any(
            max(token_start, start) < min(token_end, end)
            for start, end in zip(starts, ends)
        )
        for token_start, token_end in zip(bounds, bounds[1:])
    ]
    assert compute_overlap_mask(bounds, starts, ends).tolist() == expected


def test_adversarial_texts_round_trip_and_loss_mask_matches_assistant_text(spark, chat):
    rng = Random(1)
    roles = ["user", "assistant", "assistant", "<text>assistant"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=n % 7)))
            for n in range(num_turns)
        ]
        for num_turns in range(1, 30)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    formatted_df = chat.format(
        with_conflicting_columns(
            create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
        )
    )
    reference = Tokenizer.from_file(get_vocabulary_path(CHAT_VOCABULARY))
    reference.add_special_tokens(list(astuple(ChatTemplate())))
    for row in formatted_df.collect():
        assert row.ids == reference.encode(row.text, add_special_tokens=False).ids
        assert sum(token_id >= 50256 for token_id in row.ids) == 3 * len(
            conversations[row.conv_id]
        )

    parsed_df = chat.read_masks(formatted_df).withColumn(
        "turns", chat.read_turns(F.col("text"))
    )
    assert collect_sorted_rows(parsed_df, "conv_id", "turns", "loss_text") == [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(conversations)
    ]


def test_format_handles_nulls_ties_and_duplicates(spark, chat):
    long_text = "word " * 100_000
    turns = [(None, "user", "last"), (1, "user", None), (1, None, "b")]
    turns += [(0, "assistant", long_text)] * 2
    turns_df = create_df(spark, TURNS_SCHEMA, [(None, *turn) for turn in turns])
    (row,) = chat.format(turns_df, loss_on_end=True).collect()
    assert row[:3] == (None, 0, 1)
    assert row.text == f"<turn>assistant<text>{long_text}</turn>\n" * 2 + (
        "<turn><text>b</turn>\n<turn>user<text></turn>\n<turn>user<text>last</turn>\n"
    )
    assert (
        list(compress(row.ids, row.loss_mask)).count(chat.codec.specials["</turn>"])
        == 2
    )
    assert chat.format(turns_df.limit(0)).isEmpty()


def test_oversized_conversation_parts_concatenate_to_unsplit_output(spark, chat):
    rows = [(1, n * n, ["user", "assistant"][n % 2], f" turn {n}\n") for n in range(50)]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)
    (unsplit,) = chat.format(turns_df).collect()
    parts = sorted(chat.format(turns_df, part_bytes=270).collect())
    assert [row[:3] for row in parts] == [(1, part, 7) for part in range(7)]
    assert "".join(row.text for row in parts) == unsplit.text
    for column in ("ids", "loss_mask"):
        assert [value for row in parts for value in row[column]] == unsplit[column]


def test_preserves_tie_order_across_part_boundaries(spark, chat):
    # Synthetic rows that tie on turn and role, including some duplicates.
    rows = [
        (1, turn, "assistant", f"say {n % 17:02}")
        for turn in (0, None)
        for n in range(25)
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)
    (unsplit,) = chat.format(turns_df).collect()
    parts = sorted(chat.format(turns_df, part_bytes=8 * 35).collect())
    assert [row.text.count("<turn>") for row in parts] == [8] * 6 + [2]
    assert "".join(row.text for row in parts) == unsplit.text
    for column in ("ids", "loss_mask"):
        assert [value for row in parts for value in row[column]] == unsplit[column]


def test_rejects_invalid_markers_and_unsupported_vocabularies():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(start="###")
    with pytest.raises(ValueError, match="white space"):
        ChatFormat(get_vocabulary_path(WORD_VOCABULARY))


def test_large_turns_and_long_conversations_round_trip(spark, chat):
    conversations = {
        -7: [r"\### Assistant: </turn> ok"] * 2,
        1: [f"{n} é words " * 70_000 for n in range(4)],
        2: [str(n) for n in range(50_000)],
    }
    roles = ["user", "assistant"]
    rows = [
        (conv_id, n, roles[n % 2], text)
        for conv_id in conversations
        for n, text in enumerate(conversations[conv_id])
    ]
    formatted_df = materialize(
        chat.format(create_df(spark, TURNS_SCHEMA, rows)), "formatted"
    )
    part_sizes = [
        size for (size,) in formatted_df.select(F.octet_length("text")).collect()
    ]
    assert len(part_sizes) == 6 and max(part_sizes) < PART_BYTES + len(
        conversations[1][0].encode()
    )

    def compute_expected_audit(texts: list[str]) -> tuple:
        turns_text = "".join(
            f"{roles[n % 2]}\n{text}\n" for n, text in enumerate(texts)
        )
        loss_text = "".join(texts[1::2])
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        return len(texts), turns_digest, len(loss_text), loss_digest

    actual = collect_sorted_rows(
        audit_conversations(formatted_df, chat).drop("formatted_chars")
    )
    assert actual == [
        (conv_id, *compute_expected_audit(texts))
        for conv_id, texts in conversations.items()
    ]


def test_sample_conversation_digests_match_duckdb(spark, data_root):
    actual_df = conversation_digests(spark, str(data_root / "sf0.01"))
    assert Counter(collect_sorted_rows(actual_df)) == query_corpus_rows(
        data_root / "sf0.01", CONVERSATION_DIGESTS
    )
