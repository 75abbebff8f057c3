"""Brute-force reference implementations of the operators, and builders for synthetic test documents."""

from collections import defaultdict
from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tallyhouse.frames import create_literal_df
from tests.support import collect_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """anchor bucket checksum component_id ends fingerprint formatted host is_toxic kept layout line_hash
    lines loss_spans matches node page part query_id rank removed score shard site slots starts token_ids
    turns""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two words here",
    "nul\0byte",
    "é" * 70,
    "日本語😀" * 20,
    "A b " * 40,
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    )


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_overlapping_corpus(seed: int = 0) -> list[tuple]:
    """Generate documents with shared passages, exact duplicates, edge-case texts, and null, negative and duplicate IDs."""
    rng = Random(seed)
    passages = [
        generate_text(rng, rng.randint(3, 60)).replace("7", "ü") for _ in range(25)
    ]

    def build_document(num_segments: int) -> str:
        shared_passages = (
            rng.choice(passages)[rng.randrange(9) :] for _ in range(num_segments)
        )
        segments = (
            rng.choice([passage, generate_text(rng, 9)]) for passage in shared_passages
        )
        return rng.choice([" ", "\n", " \t "]).join(segments)

    texts = (
        [build_document(rng.randint(1, 8)) for _ in range(120)]
        + EDGE_CASE_TEXTS * 2
        + [build_document(4000)]
    )
    texts += texts[:10] + [
        f"{generate_text(rng, 12)} {passages[0][:70]} {generate_text(rng, 12)}"
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[0],
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (2**62, texts[4]),
        (-(2**62), texts[5]),
    ]


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def compute_duplicate_masks(
    rows: Sequence[tuple[int | None, Sequence]], width: int
) -> list[list[bool]]:
    """Return a mask per sequence, marking items covered by a window that also occurs in a document with a smaller ID."""
    min_id_by_window = {}
    for doc_id, items in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (items[start : start + width], doc_id)
            for start in range(len(items) - width + 1)
        )
    masks = [[False] * len(items) for _, items in rows]
    for mask, (doc_id, items) in zip(masks, rows, strict=True):
        for start in range(len(items) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[items[start : start + width]] < doc_id
            ):
                mask[start : start + width] = [True] * width
    return masks


def spans(mask: list[bool]) -> list[dict]:
    masked_runs = (
        list(indices)
        for is_masked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [{"start": indices[0], "end": indices[-1] + 1} for indices in masked_runs]


def drop_masked_items(items: Sequence, mask: list[bool]) -> list:
    return [item for item, is_masked in zip(items, mask, strict=True) if not is_masked]


def simhash(text: str | None, width: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[start : start + width]), 42):064b}"
        for start in starts
    ]
    return sum(
        1 << 63 - bit_index
        for bit_index, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(bits)
    )


def cluster_by_simhash(rows: Sequence[tuple], radius: int = 4) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and the smallest ID in its connected component."""
    fingerprints = [simhash(text) for _, text in rows]
    ids_by_fingerprint = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        if doc_id is not None:
            ids_by_fingerprint[fingerprint].append(doc_id)
    labels = {}
    for root in sorted(
        ids_by_fingerprint, key=lambda fingerprint: min(ids_by_fingerprint[fingerprint])
    ):
        stack = [root]
        while stack:
            if (fingerprint := stack.pop()) not in labels:
                labels[fingerprint] = min(ids_by_fingerprint[root])
                stack += [
                    other
                    for other in ids_by_fingerprint
                    if (other ^ fingerprint).bit_count() <= radius
                ]
    return [
        (row[0], value, labels.get(value))
        for row, value in zip(rows, fingerprints, strict=True)
    ]


def substring_distance(pattern: Sequence, text: Sequence) -> int:
    previous = [0] * (len(text) + 1)
    for row, pattern_item in enumerate(pattern, 1):
        current = [row]
        for column, text_item in enumerate(text):
            current.append(
                min(
                    previous[column] + (pattern_item != text_item),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return min(previous)
