from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import repeats, substring_dedup
from tallyhouse.llm.arrays import GOLDEN_RATIO_64
from tallyhouse.llm.substring_dedup import remove_repeated_windows, rolling_hashes
from tests.llm import plain
from tests.support import assert_rows_equal, collect_tuples


@pytest.mark.parametrize("length", [0, 2, 3, 20])
def test_rolling_hashes_match_polynomial_hash_of_each_window(length):
    tokens = np.random.default_rng(0).integers(2**64, size=length, dtype=np.uint64)
    base = int(GOLDEN_RATIO_64)
    windows = zip(*(tokens[offset:].tolist() for offset in range(3)))
    assert rolling_hashes(tokens, 3, GOLDEN_RATIO_64).tolist() == [
        ((a * base + b) * base + c) % 2**64 for a, b, c in windows
    ]


@pytest.mark.parametrize("width, passes", [(13, 2), (1, 1), (40, 3)])
def test_window_deduplication_matches_brute_force(spark, no_broadcast, width, passes):
    rows = plain.generate_overlapping_corpus()
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    expected = [
        (doc_id, plain.drop_masked_items(words, mask), len(words), plain.spans(mask))
        for (doc_id, words), mask in zip(
            tokenized_rows,
            plain.compute_duplicate_masks(tokenized_rows, width),
            strict=True,
        )
    ]
    deduplicated_rows = collect_tuples(
        remove_repeated_windows(plain.documents(spark, rows), width, passes)
    )
    actual = [
        (doc_id, text.encode().split(), word_count, removed_spans)
        for doc_id, text, word_count, removed_spans in deduplicated_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_detects_duplicates_in_original_text_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\na  b\nc d\n e"),
        (3, "b c d"),
        (4, "A b c"),
        (5, "a b\xa0c"),
    ]
    deduplicated_df = remove_repeated_windows(
        plain.documents(spark, rows), window_words=3
    ).select("doc_id", "text")
    assert_rows_equal(
        deduplicated_df, [rows[0], (2, " x\ty\nd\n e"), (3, ""), *rows[3:]]
    )


def test_pre_aggregation_emits_repeated_window_once_per_partition():
    duplicates_batch = pa.record_batch(
        {
            "doc_id": [*[0] * 1000, *range(1000)],
            "checksum": [7] * 2000,
            "text": [b"a b c"] * 2000,
        }
    )
    hash_windows = partial(substring_dedup._hash_windows, width=3)
    candidates, known_duplicates = repeats._pre_aggregate_partition(
        iter([duplicates_batch]),
        hash_windows,
        with_first=False,
        buckets=10,
        share=0,
        passes=1,
    )
    assert candidates[2].to_pylist() == [[0]]
    assert (
        sorted(known_duplicates[2].flatten().to_pylist()) == list(range(1, 1000))
        and max(map(len, known_duplicates[2])) < 150
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert_rows_equal(
        remove_repeated_windows(plain.documents(spark, rows)),
        [(doc_id, "", 0, []) for doc_id, _ in rows],
    )
