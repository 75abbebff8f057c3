from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import bwt, repeats, suffix_dedup, tasks
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.support import assert_rows_equal, sum_shuffle_metric


def expected_rows(rows: list[tuple], width: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = []
    for (doc_id, data), mask in zip(
        encoded, plain.compute_duplicate_masks(encoded, width), strict=True
    ):
        deduped = bytes(plain.drop_masked_items(data, mask))
        expected.append(
            (
                doc_id,
                len(data),
                deduped,
                deduped.decode(errors="replace"),
                plain.spans(mask),
            )
        )
    return expected


@pytest.mark.parametrize(
    "block_rows, longest", [(1, 6), (7, 12), (bwt.BLOCK_ROWS, 40), (500, 300)]
)
def test_bwt_matches_naive_suffix_sort(tmp_path, monkeypatch, block_rows, longest):
    monkeypatch.setattr(bwt, "BLOCK_ROWS", block_rows)
    rng = Random(block_rows)
    for alphabet in (b"a", b"ab", b"ab\0\xfe", b"abcdefghij"):
        strings = [
            bytes(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(7)
        ]
        strings = sorted([*strings, strings[0], b"a" * longest], key=len, reverse=True)
        suffixes = sorted(
            (text[pos:], i, pos)
            for i, text in enumerate(strings)
            for pos in range(len(text) + 1)
        )
        symbols, lcp = bwt.transform(strings, tmp_path.as_uri())

        assert symbols.tolist() == [
            strings[i][pos - 1] if pos else bwt.END for _, i, pos in suffixes
        ]
        assert lcp.tolist() == [
            0,
            *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
        ]
        for length, string_ids, rows in bwt.iter_suffix_rows(
            symbols, np.array([len(text) for text in strings])
        ):
            assert [suffixes[row][:2] for row in rows] == [
                (strings[i][-length:], i) for i in string_ids
            ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("width", [50, 9, 200])
def test_removed_spans_match_sliding_window_reference(spark, width):
    rows = plain.generate_overlapping_corpus()
    assert_rows_equal(
        remove_repeated_bytes(plain.documents(spark, rows), width),
        expected_rows(rows, width),
    )


def test_common_phrase_in_many_contexts_is_partitioned_without_losing_matches(
    spark, no_broadcast, folder
):
    rng = Random(0)
    phrase = "a stock phrase that all of these texts use"
    rows = [
        (doc_id, phrase.join("".join(rng.choices("xy", k=9)) for _ in "ab"))
        for doc_id in range(60)
    ]
    deduped_df = remove_repeated_bytes(
        plain.documents(spark, rows),
        collection_segments=20,
        work_dir=f"{folder}/with space",
    )
    assert_rows_equal(deduped_df, expected_rows(rows, 50))


def test_segments_are_shuffled_once(spark, monkeypatch):
    shuffle_records, materialized = [], {}

    def settle_spy(df, label):
        shuffle_records.append(sum_shuffle_metric(df, "shuffleRecordsWritten"))
        materialized[label] = tasks.settle(df, label)
        return materialized[label]

    for module in (repeats, suffix_dedup):
        monkeypatch.setattr(module, "settle", settle_spy)
    texts = [plain.generate_text(Random(seed), 2000) for seed in range(15)]
    remove_repeated_bytes(plain.documents(spark, list(enumerate(texts * 2))))
    assert sum(shuffle_records) < 1.1 * materialized["segments"].count()


def test_candidate_search_shuffles_truncated_keys(spark, monkeypatch):
    shuffle_bytes = []

    def settle_spy(df, label):
        shuffle_bytes.append(sum_shuffle_metric(df, "dataSize"))
        return tasks.settle(df, label)

    monkeypatch.setattr(repeats, "settle", settle_spy)
    monkeypatch.setattr(tasks, "ONE_ROW_GROUP_BYTES", 0)
    texts = [plain.generate_text(Random(seed), 10_000) for seed in range(20)]
    suffix_dedup._find_candidate_segments(
        repeats.to_keyed_texts(plain.documents(spark, list(enumerate(texts)))), 50
    )
    # There is one span per ten input bytes. Uncompressed, it takes 24 bytes with a half-width key, 28 with a full key.
    assert sum(shuffle_bytes) < 2.6 * sum(map(len, texts))


def test_truncated_key_collisions_do_not_lose_matches(spark):
    def hash_spans(texts: list[bytes]) -> repeats.HashedSpans:
        keys = np.array([int(text) for text in texts], np.uint64)
        return repeats.HashedSpans(
            np.arange(len(keys)), np.zeros(len(keys)), np.ones(len(keys)), keys, keys
        )

    texts_df = repeats.to_keyed_texts(
        plain.documents(spark, [(1, "1"), (2, "2"), (3, "2")])
    )
    partitioned_df = texts_df.repartitionById(2, (texts_df["doc_id"] == 3).cast("int"))
    spans_df = repeats.find_repeated_spans(
        partitioned_df, hash_spans, bytes_per_piece=1, with_first=True, rough=True
    )
    assert_rows_equal(spans_df.select("doc_id"), [(2,), (3,)])


def test_handles_edge_case_rows_and_periodic_texts_with_skewed_anchors(spark):
    line = "the same line, over and over. "
    passage = plain.generate_text(Random(0), 40)
    rows = [
        (1, None),
        (None, passage),
        (2, "-" * 3000),
        (3, "-" * 60),
        (4, line * 60),
        (5, f"a {line * 3}"),
        (6, ""),
    ]
    rows += [(7, passage)] * 30 + [
        (7, f"{passage} or {passage}"),
        (8, passage[20:] * 2),
        (8, None),
    ]
    assert_rows_equal(
        remove_repeated_bytes(plain.documents(spark, rows), collection_segments=20),
        expected_rows(rows, 50),
    )


def test_collection_emits_duplicate_segments_incrementally(tmp_path):
    def make_batch(*doc_ids: int) -> pa.RecordBatch:
        segment_fields = {"checksum": 0, "start": 0, "anchor": 0, "segment": b"x" * 60}
        return pa.RecordBatch.from_pylist(
            [segment_fields | {"doc_id": doc_id} for doc_id in doc_ids]
        )

    batches = iter([make_batch(5, 4, 6), make_batch(2, 7), make_batch(3, 2)])
    duplicates = suffix_dedup._find_repeats_in_collection(
        batches, 50, tmp_path.as_uri()
    )
    assert [doc_id for doc_ids, *_ in duplicates for doc_id in doc_ids.to_pylist()] == [
        5,
        6,
        4,
        7,
        3,
    ]


def test_match_must_be_contained_in_one_earlier_document(spark):
    text = "".join(f"{number:02}" for number in range(50))
    rows = [
        (1, text[:49]),
        (2, text[49:]),
        (3, text[:98]),
        (4, f"<{text[:50]}>"),
        (5, text[::-1] * 2),
    ]
    modified_df = remove_repeated_bytes(plain.documents(spark, rows)).filter(
        "size(removed) > 0"
    )
    assert_rows_equal(
        modified_df.select("doc_id", "text", "removed"),
        [(4, "<>", [{"start": 1, "end": 51}])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    assert_rows_equal(
        remove_repeated_bytes(plain.documents(spark, rows)), expected_rows(rows, 50)
    )
