"""Test that byte-pair encoding and decoding match the ``tokenizers`` library."""

import hashlib
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pullscribe.llm.bpe import (
    FAST_PATH_CHARACTERS,
    BpeTokenizer,
    decode_documents,
    encode_documents,
    get_vocabulary_path,
)
from pullscribe.llm.merges import SHORT_WORD_THRESHOLD
from pullscribe.llm.queries import CHAT_VOCABULARY, WORD_VOCABULARY, token_round_trips
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    query_corpus_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's  12 o'clock;\r\n\n they'LL go \u00a0  on ",
    "<|endoftext|>a<|ENDOFTEXT|> <|startoftext|><|",
    "ΟΔΟΣ İstanbul Cafe\u0301 ﬁ 😀👍🏽 日本語 \x00\x1c\x85",
    *(
        "a" * length
        for length in range(SHORT_WORD_THRESHOLD - 1, SHORT_WORD_THRESHOLD + 3)
    ),
    "thereandbackagain" * 3000,
]
FRAGMENTS = st.sampled_from([*" \n\u00a0É1!", "  ", "'s", "the", "<|endoftext|>"])


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, CHAT_VOCABULARY])
def pair(request):
    path = get_vocabulary_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


def assert_matches_reference(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, reference = tokenizer_pair
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected_ids
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)
    assert tokenizer.decode(ids).to_pylist() == expected_texts


def test_edge_case_texts_match_reference(pair):
    assert_matches_reference(pair, EDGE_CASE_TEXTS)


def test_fast_path_characters_match_reference(pair):
    fast_path_chars = re.findall(
        f"[{FAST_PATH_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    assert_matches_reference(pair, [f"a{c}1{c}!{c}{c} {c} " for c in fast_path_chars])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
    )
)
def test_arbitrary_texts_match_reference(pair, texts):
    assert_matches_reference(pair, texts)


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_encode_decode_round_trip(spark, packed):
    tokenizer = BpeTokenizer(get_vocabulary_path(CHAT_VOCABULARY))
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, None), (99, None)]
    documents_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    for input_df, expected in ((documents_df, rows), (documents_df.limit(0), [])):
        decoded_df = decode_documents(
            encode_documents(input_df, tokenizer, packed), tokenizer
        )
        actual = sorted(collect_sorted_rows(decoded_df, "doc_id", "text"), key=repr)
        assert actual == sorted(
            ((doc_id, text or "") for doc_id, text in expected), key=repr
        )


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    rows = [(None, "old"), ([64, None, -1, 10**6, 65], "old"), ([127], "old")]
    encoded_df = create_df(spark, "ids array<int>, text string", rows)
    decoded_df = decode_documents(
        encoded_df, BpeTokenizer(get_vocabulary_path(CHAT_VOCABULARY))
    )
    assert collect_sorted_rows(decoded_df, "text") == [("",), ("ab",), ("\ufffd",)]


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(get_vocabulary_path(WORD_VOCABULARY)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(str(tmp_path / "other.json"))


def test_sample_documents_match_reference(spark, data_root):
    reference = Tokenizer.from_file(get_vocabulary_path(WORD_VOCABULARY))
    expected = []
    for doc_id, text in query_corpus_rows(
        data_root / "sf0.001", "SELECT doc_id, text FROM documents"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in hash_inputs))
        )
    assert collect_sorted_rows(
        token_round_trips(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)


@pytest.mark.parametrize("per_step", [1, 3])
def test_batch_size_does_not_affect_token_ids(pair, monkeypatch, per_step):
    monkeypatch.setattr("pullscribe.llm.bpe._CHUNKS_PER_STEP", per_step)
    monkeypatch.setattr("pullscribe.llm.merges.WORDS_PER_STEP", per_step)
    assert_matches_reference(pair, EDGE_CASE_TEXTS)
