from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import cgk
from tallyhouse.llm.decontamination import (
    BenchmarkIndex,
    MatchOptions,
    drop_contaminated,
    find_contamination,
)
from tests.llm import plain
from tests.support import assert_rows_equal

ITEM = "Which of these ten rivers flows north into the sea?"


def benchmark(spark, *items: tuple):
    return plain.with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["new"], ["new", words[index]]])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    assert cgk.substring_edit_distance(pattern, text) == plain.substring_distance(
        pattern, text
    )


def test_cgk_walks_resynchronize_after_insertion():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 2**64, size=(2, 200), dtype=np.uint64)
    windows = np.stack([symbols[0], np.insert(symbols[0], 3, 12345)[:-1], symbols[1]])
    embeddings = cgk.embed(
        windows, np.array([cgk.Walk.draw(200, rng).coins for _ in range(50)])
    )
    shifted_distance, unrelated_distance = np.median(
        (embeddings[:, :, 1:] != embeddings[:, :, :1]).mean(axis=0), axis=0
    )
    assert (
        shifted_distance < 0.05
        and unrelated_distance > 0.9
        and (windows[0] != windows[1]).mean() > 0.9
    )


@pytest.mark.parametrize("edit_ratio, least_recall", [(0, 1), (0.1, 0.99), (0.2, 0.95)])
def test_detects_injected_items_at_target_recall(edit_ratio, least_recall):
    rng = Random(0)
    items = [
        (item_id, plain.generate_text(rng, 5 + item_id % 90)) for item_id in range(400)
    ]
    passages = [
        apply_random_edits(rng, text, int(edit_ratio * len(text.split())))
        for _, text in items
    ]
    texts = [
        f"{plain.generate_text(rng, n % 30)} {passage} {plain.generate_text(rng, n % 7)}"
        for n, passage in enumerate(passages)
    ]
    matches_per_text = BenchmarkIndex(items, MatchOptions()).matches(texts)
    assert np.mean([bool(matches) for matches in matches_per_text]) >= least_recall
    for (item_id, item_text), text, matches in zip(
        items, texts, matches_per_text, strict=True
    ):
        assert matches in (
            [],
            [(plain.substring_distance(item_text.split(), text.split()), item_id)],
        )


@pytest.mark.parametrize(
    "matching",
    [
        MatchOptions(target_recall=0.999),
        MatchOptions(target_recall=0.999, block_bytes=60),
    ],
)
def test_handles_edge_case_documents_and_benchmark_items(spark, matching):
    other_item = "Name the third planet from the sun"
    filler = plain.generate_text(Random(0), 200_000)
    benchmark_df = benchmark(
        spark,
        (1, ITEM),
        (1, ITEM),
        (None, other_item),
        (2, None),
        (3, ""),
        (4, "two words here"),
    )
    contaminated_cases = [
        (1, "WHICH of these ten\nrivers, flows north into the “sea”", [(0, 1)]),
        (1, "which of these rivers flows south into the sea", [(2, 1)]),
        (None, f"{ITEM} {ITEM} {other_item}", [(0, None), (0, 1)]),
        (2, f"{filler} {ITEM}", [(0, 1)]),
    ]
    clean_rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (9, "which of those nine rivers flows south into the sea"),
    ]
    clean_rows += [(10, ITEM[:25]), (11, ITEM[25:])]
    documents_df = plain.documents(
        spark, [row[:2] for row in contaminated_cases] + clean_rows
    )

    expected = [
        (doc_id, [{"edits": edits, "item_id": item_id} for edits, item_id in matches])
        for doc_id, _, matches in contaminated_cases
    ]
    assert_rows_equal(
        find_contamination(documents_df, benchmark_df, matching),
        expected + [(doc_id, []) for doc_id, _ in clean_rows],
    )
    assert_rows_equal(
        drop_contaminated(documents_df, benchmark_df, matching),
        plain.documents(spark, clean_rows),
    )


def test_matches_do_not_cross_document_boundaries():
    assert BenchmarkIndex([(1, ITEM)], MatchOptions()).matches(
        [ITEM[:25], ITEM[25:], ""]
    ) == [[], [], []]


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        find_contamination(plain.documents(spark, [(1, ITEM)]), benchmark(spark)),
        [(1, [])],
    )
    assert_rows_equal(
        find_contamination(plain.documents(spark, []), benchmark(spark, (1, ITEM))), []
    )
