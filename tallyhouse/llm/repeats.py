"""Find duplicate hashed substrings ("pieces") across a corpus and merge them into spans.

There is a piece every few bytes, so pieces are shuffled in packed arrays rather than as individual rows.
Each task pre-aggregates its pieces and shuffles only the earliest document's occurrences of each key. This avoids
skew: a passage shared by a third of all documents adds no more to its bucket than one that each task saw once.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, octet_length, struct, zip_with

from tallyhouse.frames import union_all
from tallyhouse.llm.arrays import to_list_array, flatten_list_array, mix64, runs
from tallyhouse.llm.tasks import (
    iter_chunks,
    select_document_texts,
    map_batches,
    map_groups,
    settle,
)
from tallyhouse.session import get_shuffle_partitions

# Approximate number of pieces a task holds in memory at once, on either side of the shuffle.
PIECES_IN_MEMORY = 1 << 19

TEXT_KEY = ["doc_id", "checksum"]

# A packet holds either pending pieces with their keys, or spans already resolved as duplicates (``settled``).
_PACKETS = """bucket long, settled boolean,
    doc_id array<long>, checksum array<int>, start array<int>, length array<int>, key array<{key_type}>"""


class HashedSpans(NamedTuple):
    """Hashed pieces of a batch of texts. Identical pieces share two 64-bit hashes, ``key`` and ``route``.

    ``route`` selects the bucket in which keys are compared. Bucket size does not grow with the corpus,
    so neither does the collision probability per piece.
    """

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray
    route: np.ndarray


class _Places(NamedTuple):
    """Locations of pieces within their texts, stored as parallel arrays."""

    doc_id: np.ndarray
    checksum: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, packets: pa.Table) -> "_Places":
        return cls(*(flatten_list_array(packets[name]) for name in cls._fields))

    def take(self, selection: np.ndarray) -> "_Places":
        return _Places(*(column[selection] for column in self))

    def merged(self) -> "_Places":
        """Merge overlapping or adjacent spans within each text and return them sorted."""
        spans = self.take(np.lexsort((self.start, self.checksum, self.doc_id)))
        _, counts = runs(spans.doc_id, spans.checksum)
        starts = (np.repeat(np.arange(len(counts)), counts) << 32) + spans.start
        max_ends = np.maximum.accumulate(starts + spans.length)
        is_new = starts > np.append(-1, max_ends[:-1])
        return spans.take(is_new)._replace(
            length=(max_ends[np.roll(is_new, -1)] - starts[is_new]).astype(np.int32)
        )


def to_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes, and a ``checksum`` that distinguishes texts with the same id."""
    return select_document_texts(documents).select(
        "doc_id",
        F.hash("text").alias("checksum"),
        col("text").cast("binary").alias("text"),
    )


def find_repeated_spans(
    texts: DataFrame,
    cut: Callable[[list[bytes]], HashedSpans],
    bytes_per_piece: float,
    with_first: bool,
    passes: int = 1,
    rough: bool = False,
) -> DataFrame:
    """Return the maximal spans covered by duplicate pieces in each text, as sorted ``starts`` and ``ends``.

    Args:
        texts: output of ``to_keyed_texts``. Rows with a null id are ignored.
        cut: function that extracts hashed pieces from a chunk of texts.
        bytes_per_piece: typical stride between pieces, used to size the buckets.
        with_first: include every occurrence of a duplicate piece, even the first. Otherwise, include only pieces
            that also occur in a document with a smaller id.
        passes: number of sequential passes, each processing one shard of the buckets. Every pass rereads all texts
            but needs shuffle space only for its own shard.
        rough: truncate keys to 32 bits for the shuffle, for callers that verify matches against the text. There are
            no false negatives, and the false positive rate is about 1 in 8,000.
    """
    texts = texts.filter(col("doc_id").isNotNull())
    estimated_pieces = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / bytes_per_piece
    buckets = _num_buckets(texts, estimated_pieces / passes)
    # Pre-aggregation depends on row order, so sort to ensure that a retried task produces the same output.
    texts = texts.sortWithinPartitions(TEXT_KEY)

    def run_pass(share: int) -> DataFrame:
        map_fn = partial(
            _pre_aggregate_partition,
            cut=cut,
            with_first=with_first,
            buckets=buckets,
            share=share,
            passes=passes,
            rough=rough,
        )
        reduce_fn = partial(
            _find_bucket_duplicates, with_first=with_first, buckets=buckets
        )
        schema = _PACKETS.format(key_type="int" if rough else "long")
        return map_groups(
            map_batches(texts, map_fn, schema), "bucket", reduce_fn, schema
        )

    return _merge_spans_by_text(
        union_all(
            [
                *(settle(run_pass(share), "repeats") for share in range(1, passes)),
                run_pass(0),
            ]
        )
    )


def merge_spans(spans: DataFrame, expected_rows: int) -> DataFrame:
    """Merge rows of ``doc_id``, ``checksum``, ``start`` and ``length`` into the ``find_repeated_spans`` format."""
    buckets = _num_buckets(spans, expected_rows)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for columns in _coalesce_batches(
            [batch[name].to_numpy() for name in _Places._fields] for batch in batches
        ):
            yield _pack_resolved_spans(_Places(*columns), buckets)

    return _merge_spans_by_text(
        map_batches(spans, pack_partition, _PACKETS.format(key_type="long"))
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join ``starts`` and ``ends`` onto each text, defaulting to empty arrays for texts without spans."""
    empty_array = array().cast("array<int>")
    joined = texts.join(spans, TEXT_KEY, "left")
    return joined.withColumns(
        {name: coalesce(name, empty_array) for name in ("starts", "ends")}
    )


def span_structs() -> Column:
    """Zip ``starts`` and ``ends`` into an array of structs with ``start`` and ``end`` fields."""
    return zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _find_duplicate_indices(
    keys: np.ndarray, doc_ids: np.ndarray, with_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate pieces, and the indices of each key's pieces in its earliest document."""
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    doc_ids = doc_ids[order]
    in_later_doc = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    return (
        order[np.repeat(counts > 1, counts) if with_first else in_later_doc],
        order[~in_later_doc],
    )


def _num_buckets(df: DataFrame, num_pieces: float) -> int:
    return max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(num_pieces / PIECES_IN_MEMORY),
    )


def _coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small columnar batches until they reach ``PIECES_IN_MEMORY`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for columns in batches:
        buffer.append(columns)
        num_rows += len(columns[0])
        if num_rows >= PIECES_IN_MEMORY:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, num_rows = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _pre_aggregate_partition(
    batches: Iterator[pa.RecordBatch],
    cut: Callable,
    with_first: bool,
    buckets: int,
    share: int,
    passes: int,
    rough: bool = False,
) -> Iterator[list]:
    """Resolve this pass's duplicates within a partition, and pack the earliest occurrences for global comparison."""

    def extract_pieces(chunk: pa.RecordBatch) -> list[np.ndarray]:
        pieces = cut(chunk["text"].to_pylist())
        pass_indices = np.flatnonzero(pieces.route % passes == share)
        ids = (chunk[name].to_numpy()[pieces.owner[pass_indices]] for name in TEXT_KEY)
        extents = (
            column[pass_indices].astype(np.int32)
            for column in (pieces.start, pieces.length)
        )
        return [
            pieces.route[pass_indices] // passes,
            pieces.key[pass_indices].view(np.int64),
            *ids,
            *extents,
        ]

    for routes, keys, *columns in _coalesce_batches(
        map(extract_pieces, _deduplicate_sorted_rows(iter_chunks(batches, "text")))
    ):
        locations = _Places(*columns)
        duplicates, earliest = _find_duplicate_indices(
            keys, locations.doc_id, with_first
        )
        # Restore text order so that the ids and offsets in a packet compress well.
        earliest.sort()
        # Truncate keys only after local deduplication, where a collision would stop a piece from reaching its bucket.
        shuffle_keys = keys[earliest] >> 32 if rough else keys[earliest]
        yield _pack_by_bucket(
            routes[earliest], buckets, False, *locations.take(earliest), shuffle_keys
        )
        yield _pack_resolved_spans(locations.take(duplicates), buckets)


def _deduplicate_sorted_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted rows by ``TEXT_KEY``. Otherwise, all copies of a row would tie as the earliest document."""
    last_key = None
    for batch in batches:
        keys = [
            last_key,
            *zip(*(batch[name].to_pylist() for name in TEXT_KEY), strict=True),
        ]
        if keys[-1] != last_key:
            yield batch.filter(
                [key != previous_key for previous_key, key in pairwise(keys)]
            )
        last_key = keys[-1]


def _find_bucket_duplicates(packets: pa.Table, with_first: bool, buckets: int) -> list:
    """Find the duplicate pieces in one bucket and pack them with the bucket's already resolved spans."""
    locations = _Places.of(packets)
    is_resolved = np.repeat(
        packets["settled"].to_numpy(), packets["key"].combine_chunks().value_lengths()
    )
    pending = np.flatnonzero(~is_resolved)
    duplicates, _ = _find_duplicate_indices(
        flatten_list_array(packets["key"])[pending],
        locations.doc_id[pending],
        with_first,
    )
    return _pack_resolved_spans(
        locations.take(np.append(np.flatnonzero(is_resolved), pending[duplicates])),
        buckets,
    )


def _pack_by_bucket(
    routes: np.ndarray, buckets: int, is_resolved: bool, *columns: np.ndarray
) -> list:
    bucket_ids = (routes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = runs(bucket_ids[order])
    return [
        bucket_ids[order[starts]],
        np.full(len(starts), is_resolved),
        *(to_list_array(column[order], starts) for column in columns),
    ]


def _pack_resolved_spans(locations: _Places, buckets: int) -> list:
    """Merge resolved duplicate spans and pack them into buckets by document id."""
    spans = locations.merged()
    return _pack_by_bucket(
        mix64(spans.doc_id.view(np.uint64)),
        buckets,
        True,
        *spans,
        np.zeros_like(spans.doc_id)
    )


def _merge_spans_by_text(packets: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent resolved spans, returning one row per text that has any."""

    def merge_bucket(bucket: pa.Table) -> list:
        spans = _Places.of(bucket).merged()
        offsets, _ = runs(spans.doc_id, spans.checksum)
        bounds = to_list_array(spans.start, offsets), to_list_array(
            spans.start + spans.length, offsets
        )
        return [spans.doc_id[offsets], spans.checksum[offsets], *bounds]

    schema = "doc_id long, checksum int, starts array<int>, ends array<int>"
    return settle(
        map_groups(packets.drop("key"), "bucket", merge_bucket, schema), "spans"
    )
