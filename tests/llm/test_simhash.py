from random import Random

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import simhash
from tests.llm import plain
from tests.support import assert_rows_equal, collect_tuples


def generate_chained_near_duplicates() -> list[tuple]:
    """Generate documents through successive one-word edits, so near-duplicate groups form long chains."""
    rng = Random(0)
    texts = [*plain.EDGE_CASE_TEXTS, "É b", "é B", "é b"]
    for _ in range(4):
        words = plain.generate_text(rng, 300).split()
        for _ in range(50):
            words[rng.randrange(300)] = plain.generate_text(rng, 1)
            texts.append(" ".join(words))
    texts += [texts[-1].upper()] * 100 + [plain.generate_text(rng, 100_000)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[20], (None, texts[30]), (None, "nobody else has this")]


def collect_unsigned_fingerprints(groups_df) -> list[tuple]:
    return sorted(
        (
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in collect_tuples(groups_df)
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    "options", [{}, {"tile_size": 3}, {"shard_size": 4}, {"radius": 0}, {"radius": 9}]
)
def test_groups_match_brute_force(spark, options):
    rows = generate_chained_near_duplicates()
    expected = plain.cluster_by_simhash(rows, options.get("radius", 4))
    assert collect_unsigned_fingerprints(
        simhash.find_near_duplicates(plain.documents(spark, rows), **options)
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("count", [10**3, 10**6, 10**8, 3 * 10**10])
def test_near_duplicates_share_a_shard_and_shard_size_is_bounded(count):
    rng = Random(count)
    masks = simhash.shard_masks(count, 4, simhash.SHARD_SIZE)
    assert len(masks) <= 15 and all(
        count >> mask.bit_count() <= simhash.SHARD_SIZE for mask in masks
    )
    for _ in range(2000):
        differing_bits = sum(
            1 << bit for bit in rng.sample(range(max(*masks, 15).bit_length()), 4)
        )
        assert any(differing_bits & mask == 0 for mask in masks)


def test_prunes_tile_pairs_by_popcount_difference(spark):
    fingerprints_df = create_literal_df(
        spark,
        [(2**popcount - 1, popcount) for popcount in (1, 5, 6, 11)],
        "fingerprint long, node long",
    )
    pairs_df = simhash._candidate_tile_pairs(
        simhash._build_tiles(fingerprints_df, [0], simhash.TILE_SIZE), radius=4
    ).filter("nodes != other_nodes")
    assert_rows_equal(pairs_df.select("nodes", "other_nodes"), [([1], [5]), ([5], [6])])


def test_deduplication_keeps_min_id_per_group_and_preserves_columns(
    spark, no_broadcast
):
    text = plain.generate_text(Random(1), 2000)
    rows = [
        (9, text),
        (4, f"{text} end"),
        (4, f"{text} end"),
        (7, None),
        (8, " "),
        (None, text),
        (1, "other"),
    ]
    documents_df = plain.documents(spark, rows)
    assert_rows_equal(
        simhash.drop_near_duplicates(documents_df),
        documents_df.filter("doc_id IS NULL OR doc_id IN (1, 4, 7)"),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(simhash.drop_near_duplicates(plain.documents(spark, [])), [])
