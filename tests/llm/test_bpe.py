import codecs
import sys
import unicodedata
from itertools import product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import bpe
from tallyhouse.llm.queries import load_default_vocabulary
from tallyhouse.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.llm import plain
from tests.support import assert_rows_equal

VOCABULARY = load_default_vocabulary()
RANKS = VOCABULARY.ranks()
TOKENIZER = bpe.Tokenizer(VOCABULARY)
SHORT_STRINGS = [
    bytes(letters) for length in (2, 3, 4) for letters in product(b"ab", repeat=length)
]


def library(
    ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_TOKENIZER = library(RANKS)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(SHORT_STRINGS), unique=True),
    st.lists(st.text("ab", min_size=1), max_size=20),
)
def test_transducer_matches_tiktoken_for_any_merge_order(merged_tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    transducer = MergeTransducer(ranks)
    reference = library(ranks, ".+")
    assert [transducer.encode(piece.encode()) for piece in pieces] == list(
        map(reference.encode_ordinary, pieces)
    )


def test_encoding_matches_tiktoken_across_unicode_range():
    characters = (
        chr(code) for code in [*range(0x3100), *range(0x3100, sys.maxunicode, 11)]
    )
    text = "".join(
        f"a{char}'s  {char}1"
        for char in characters
        if unicodedata.category(char) not in ("Cs", "Cn")
    )
    assert TOKENIZER.encode(text).tolist() == REFERENCE_TOKENIZER.encode_ordinary(text)


@pytest.mark.parametrize(
    "piece",
    [b"a" * 5000, b"=" * 5000, b"internationalization" * 300, "日本語".encode() * 500],
)
def test_tokens_are_emitted_after_a_bounded_lookahead(piece):
    transducer, emitted = MergeTransducer(RANKS), []
    state = transducer.start
    for byte in piece:
        ids, state = transducer.read(bytes([byte]), state)
        emitted += ids
        assert (
            len(REFERENCE_TOKENIZER.decode_bytes(transducer.finish(state))) <= 2 * 128
        )
    assert emitted + transducer.finish(state) == REFERENCE_TOKENIZER.encode_ordinary(
        piece.decode()
    )


def test_state_cache_eviction_mid_piece_does_not_change_tokens():
    word = "antidisestablishmentarianism" * 3
    assert MergeTransducer(RANKS, max_transitions=5).encode(
        word.encode()
    ) == REFERENCE_TOKENIZER.encode_ordinary(word)


@given(
    st.lists(
        st.binary(max_size=5)
        | st.lists(st.sampled_from(b"a\x80\x90\xa0\xc3\xe0\xed\xf0\xf4")).map(bytes)
    )
)
def test_stream_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_characters_as_soon_as_complete():
    ids = TOKENIZER.encode("ok 😀 日本 é")
    reference_decoder = codecs.getincrementaldecoder("utf-8")()
    chunks = list(TOKENIZER.decode_stream(np.split(ids, len(ids))))
    assert chunks == [
        *(
            reference_decoder.decode(
                REFERENCE_TOKENIZER.decode_single_token_bytes(token)
            )
            for token in ids
        ),
        "",
    ]
    assert "" in chunks[:-1]


def test_edge_case_rows_round_trip(spark):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's  \n\n x",
        "long text, naïve 😀 " * 60_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "same id")]
    encoded_df = bpe.encode(plain.documents(spark, rows), VOCABULARY)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, REFERENCE_TOKENIZER.encode_ordinary(text or ""))
            for doc_id, text in rows
        ],
    )
    decoded_df = bpe.decode(plain.with_conflicting_columns(encoded_df), VOCABULARY)
    assert_rows_equal(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    corrupt_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert_rows_equal(
        bpe.round_trip(corrupt_df, VOCABULARY).select("text", "is_lossless"),
        [("a�b", True)],
    )


def test_invalid_token_sequences_decode_to_replacement_characters(spark):
    rows = [
        (0, None),
        (1, []),
        (2, [RANKS[b"a"], None, -5, 10**6]),
        (3, [RANKS[b"\xe6"]]),
    ]
    decoded_df = bpe.decode(
        create_literal_df(spark, rows, "doc_id long, token_ids array<int>"), VOCABULARY
    )
    assert_rows_equal(decoded_df, [(0, ""), (1, ""), (2, "a���"), (3, "�")])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(bpe.round_trip(plain.documents(spark, []), VOCABULARY), [])


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary(b"YQ== 0\n").ranks()
