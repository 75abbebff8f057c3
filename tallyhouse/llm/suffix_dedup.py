"""Byte-level exact substring deduplication across documents, using suffix sorting.

A suffix array over the whole corpus is too large for one task, so the corpus is partitioned into small
collections such that equal substrings always end up in the same collection:

1. Every window of ``min_bytes`` has an anchor (minimizer): the minimum hash of its substrings of a shorter length.
   Consecutive windows with the same anchor form a segment. Long anchors rarely recur by chance, and text
   whose long anchors are unique cannot be duplicated, so it is filtered out.
2. The remaining text is segmented by short anchors, which give longer segments with less overlap. Segments and
   their locations are partitioned by anchor in one shuffle. A later copy of a segment is a duplicate in full. It is
   split off as soon as an earlier copy is seen, before or after the shuffle, so frequent segments do not cause skew.
3. In each collection, the suffixes of all segments that share an anchor are sorted column by column (see
   ``bwt``). Adjacent suffixes with a common prefix of ``min_bytes`` start with the same window, which is kept
   only in the document with the smallest id.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_join,
    array_prepend,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
    zip_with,
)

from tallyhouse.frames import union_all
from tallyhouse.llm import bwt
from tallyhouse.llm.arrays import GOLDEN_RATIO_64, mix64, ranges, runs
from tallyhouse.llm.repeats import (
    TEXT_KEY,
    HashedSpans,
    to_keyed_texts,
    merge_spans,
    find_repeated_spans,
    span_structs,
    with_spans,
)
from tallyhouse.llm.tasks import iter_chunks, map_batches, map_group_batches, settle
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import folders

COLLECTION_SEGMENTS = 16_384
_COLLECTIONS_PER_TASK = 4
# If segments average more copies than this, each collection gets fewer distinct segments.
_COPIES_PER_SEGMENT = 3
# Approximate bytes of text per chunk for map-side deduplication before the shuffle.
_LOAD_BYTES = 1 << 20
_SLICE_WINDOWS = 1 << 16
_SEGMENT_KEY = ["anchor", "segment"]
_PLACE = [*TEXT_KEY, "start", "length"]
_PLACES = "doc_id long, checksum int, start int, length int"


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    collection_segments: int = COLLECTION_SEGMENTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original input, and matches never cross document boundaries.
    Texts that are shorter than ``min_bytes`` or have a null id are excluded from matching. Repeats within a document
    are kept. Rows that share an id are not deduplicated against each other, and each produces an output row.

    Args:
        collection_segments: approximate number of segments sorted together. Does not affect the result.
        work_dir: scratch directory that tasks use while sorting a collection. Defaults to the shared
            checkpoint folder, and must be on a file system that PyArrow can open.

    Returns:
        Per input row: ``doc_id``, ``n_bytes`` before removal, the ``kept`` bytes, their decoded ``text`` (with
        partial characters replaced by U+FFFD), and ``removed``, the maximal byte spans from
        ``start`` to ``end`` (exclusive).
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = documents.sparkSession
    texts = to_keyed_texts(documents)
    folder = folders.qualify_path(
        spark, work_dir or folders.new_scratch_path(spark, "transforms")
    )

    candidates = _find_candidate_segments(texts, min_bytes)
    count, distinct_count = candidates.agg(
        F.count("*"), approx_count_distinct("segment")
    ).first()
    is_duplicate = col("anchor").isNull()
    segments, windows = _split_skewed_anchors(
        candidates.filter(~is_duplicate), count, min_bytes, collection_segments
    )
    num_collections = max(
        1,
        math.ceil(
            max(distinct_count, count / _COPIES_PER_SEGMENT) / collection_segments
        ),
    )
    match_fn = partial(_find_repeats_in_collection, width=min_bytes, folder=folder)
    matches = settle(
        map_group_batches(
            _partition_by_collection(segments, num_collections),
            "collection",
            match_fn,
            _PLACES,
        ),
        "repeats",
    )

    repeats = union_all(
        [
            candidates.filter(is_duplicate).select(_PLACE),
            matches,
            _find_repeated_windows(windows, min_bytes),
        ]
    )
    deduplicated = with_spans(texts, merge_spans(repeats, count)).withColumn(
        "kept", _text_outside_spans()
    )
    return deduplicated.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        col("kept").cast("binary").alias("kept"),
        make_valid_utf8("kept").alias("text"),
        span_structs().alias("removed"),
    )


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``segment`` whose ``anchor`` occurs at least twice in the corpus, with its location.

    Both columns are null for segments already known to be duplicates.
    """
    long_anchor_bytes = min(2 * _anchor_bytes(width), width)
    segment_fn = partial(
        _segment_by_anchor, width=width, anchor_bytes=long_anchor_bytes
    )
    spans = find_repeated_spans(
        texts,
        segment_fn,
        bytes_per_piece=(width - long_anchor_bytes + 2) / 2,
        with_first=True,
        rough=True,
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, "text", _LOAD_BYTES):
            # Segment duplicate rows only once, since all their copies would tie for the smallest id.
            _, first_indices = np.unique(
                np.column_stack([chunk[name] for name in TEXT_KEY]),
                axis=0,
                return_index=True,
            )
            segments = pa.concat_tables(
                _extract_span_segments(subchunk, width)
                for subchunk in iter_chunks([chunk.take(first_indices)], "text")
            )
            for batch in pa.concat_tables(
                _split_duplicate_segments(segments), promote_options="default"
            ).to_batches():
                yield batch.columns

    schema = f"{_PLACES}, anchor long, segment binary"
    return settle(
        map_batches(texts.join(spans, TEXT_KEY), extract_segments, schema), "segments"
    )


def _extract_span_segments(texts: pa.RecordBatch, width: int) -> pa.Table:
    """Return the location, short ``anchor`` and ``segment`` for windows starting between ``starts`` and ``ends``."""
    row_indices = texts["starts"].value_parent_indices().to_numpy()
    starts, ends = (texts[name].flatten().to_numpy() for name in ("starts", "ends"))
    passages = _substrings(
        texts["text"].to_pylist(), row_indices, starts, ends + width - 1
    )
    spans = _segment_by_anchor(passages, width, _anchor_bytes(width))
    text_keys = (texts[name].take(row_indices[spans.owner]) for name in TEXT_KEY)
    lengths = spans.length + width - 1
    segments = pa.array(
        _substrings(passages, spans.owner, spans.start, spans.start + lengths),
        pa.binary(),
    )
    columns = [
        *text_keys,
        starts[spans.owner] + spans.start,
        lengths,
        spans.key.view(np.int64),
        segments,
    ]
    return pa.table(columns, [*_PLACE, *_SEGMENT_KEY])


def _split_duplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the rows with the smallest id for each ``segment``, and the locations of all other rows."""
    ids = segments["doc_id"].to_numpy()
    class_ids = segments["segment"].dictionary_encode().combine_chunks().indices
    is_duplicate = ids > _min_id_per_class(ids, class_ids.to_numpy())
    return segments.filter(~is_duplicate), segments.select(_PLACE).filter(is_duplicate)


def _split_skewed_anchors(
    segments: DataFrame, count: int, width: int, max_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments of anchors that fit in a collection, and each ``window`` and location of skewed anchors.

    Boilerplate produces the same anchor in many different contexts. A single collection would have to hold all
    of those segments, including their repeats within one document.
    """
    # Hash the ``count`` rows into buckets averaging half the limit. Only oversized buckets can have a skewed anchor.
    bucket = pmod("anchor", lit(2 * count // max_segments + 1)).alias("lot")
    oversized_buckets = settle(
        segments.groupBy(bucket).count().filter(col("count") > max_segments), "lots"
    )
    digests = segments.select(
        bucket, "anchor", xxhash64("segment").alias("digest"), "doc_id"
    )
    counts_per_doc = (
        digests.join(oversized_buckets, "lot", "semi")
        .groupBy("anchor", "digest", "doc_id")
        .count()
    )
    max_counts = counts_per_doc.groupBy("anchor", "digest").agg(
        F.max("count").alias("size")
    )
    skewed_anchors = settle(
        max_counts.groupBy("anchor")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > max_segments),
        "anchors",
    )

    offsets = explode(sequence(lit(0), octet_length("segment") - width))
    exploded = settle(
        segments.join(skewed_anchors, "anchor", "semi"), "crowded"
    ).withColumn("offset", offsets)
    return segments.join(skewed_anchors, "anchor", "anti"), exploded.select(
        *TEXT_KEY,
        (col("start") + col("offset")).alias("start"),
        substring("segment", col("offset") + 1, width).alias("window"),
    )


def _find_repeated_windows(windows: DataFrame, width: int) -> DataFrame:
    """Return the locations of individual windows that also occur in a document with a smaller id."""
    id_ranges = windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    id_ranges = settle(id_ranges.filter(col("earliest") < col("latest")), "holders")
    # Force a sort-merge join: windows sharing a phrase compress so well that Spark would underestimate the table size.
    repeats = windows.join(id_ranges.hint("merge"), "window").filter(
        col("earliest") < col("doc_id")
    )
    return repeats.select(*TEXT_KEY, "start", lit(width).alias("length"))


def _partition_by_collection(segments: DataFrame, num_collections: int) -> DataFrame:
    """Assign each segment a ``collection`` and repartition so that each task gets only a few collections."""
    num_partitions = max(
        get_shuffle_partitions(segments.sparkSession),
        math.ceil(num_collections / _COLLECTIONS_PER_TASK),
    )
    collection = pmod("anchor", lit(num_collections)).cast("int").alias("collection")
    return segments.select(
        *TEXT_KEY, "start", *_SEGMENT_KEY, collection
    ).repartitionById(num_partitions, "collection")


def _find_repeats_in_collection(
    batches: Iterator[pa.RecordBatch], width: int, folder: str
) -> Iterator[list]:
    """Yield the locations of windows that also occur under a smaller id. Only the earliest copies are buffered."""
    buffered = []
    for batch in batches:
        incoming = batch.append_column("length", pc.binary_length(batch["segment"]))
        earliest, duplicates = _split_duplicate_segments(
            pa.Table.from_batches([*buffered, incoming])
        )
        buffered = earliest.combine_chunks().to_batches()
        yield from (locations.columns for locations in duplicates.to_batches())

    distinct_segments = earliest.group_by(
        [*_SEGMENT_KEY, "doc_id"], use_threads=False
    ).aggregate([])
    spans = _find_previously_seen_spans(distinct_segments, width, folder)
    joined = earliest.drop_columns("length").join(
        spans, _SEGMENT_KEY, join_type="inner", use_threads=False
    )
    for matches in joined.to_batches():
        yield [
            *matches.select(TEXT_KEY).columns,
            pc.add(matches["start"], matches["first"]),
            matches["length"],
        ]


def _find_previously_seen_spans(
    collection: pa.Table, width: int, folder: str
) -> pa.Table:
    """Return the spans of each distinct segment whose windows also occur under a smaller ``doc_id``."""
    lengths = pc.binary_length(collection["segment"]).to_numpy()
    order = np.argsort(-lengths, kind="stable")
    collection, window_counts = collection.take(order), lengths[order] - width + 1
    segment_indices = np.repeat(np.arange(len(collection)), window_counts)
    is_duplicate = np.zeros(len(segment_indices), bool)

    # Equal windows have equal anchors, so a segment with a unique anchor can be excluded from the sort.
    _, anchor_indices, anchor_counts = np.unique(
        collection["anchor"], return_inverse=True, return_counts=True
    )
    if (shares_anchor := anchor_counts[anchor_indices] > 1).any():
        class_ids = _window_equivalence_classes(
            collection["segment"].filter(shares_anchor).to_pylist(), width, folder
        )
        ids = np.repeat(
            collection["doc_id"].to_numpy()[shares_anchor], window_counts[shares_anchor]
        )
        is_duplicate[shares_anchor[segment_indices]] = ids > _min_id_per_class(
            ids, class_ids
        )

    starts, sizes = runs(segment_indices, is_duplicate)
    starts, sizes = starts[is_duplicate[starts]], sizes[is_duplicate[starts]]
    keys = (collection[name].take(segment_indices[starts]) for name in _SEGMENT_KEY)
    return pa.table(
        [*keys, ranges(0, window_counts)[starts], sizes + width - 1],
        [*_SEGMENT_KEY, "first", "length"],
    )


def _min_id_per_class(ids: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each element's equivalence class. Class ids are zero-based."""
    min_ids = np.full(class_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, class_ids, ids)
    return min_ids[class_ids]


def _window_equivalence_classes(
    segments: list[bytes], width: int, folder: str
) -> np.ndarray:
    """Return a class id for each window, in segment order. Windows share an id if and only if they are equal."""
    lengths = np.fromiter(map(len, segments), np.int64)
    symbols, lcp_array = bwt.transform(segments, folder)
    class_by_row = np.cumsum(lcp_array < width, dtype=np.int32)
    ends = np.cumsum(lengths - width + 1)
    class_ids = np.empty(ends[-1], np.int32)
    for suffix_length, segment_indices, rows in bwt.iter_suffix_rows(symbols, lengths):
        if suffix_length >= width:
            class_ids[ends[segment_indices] - 1 - (suffix_length - width)] = (
                class_by_row[rows]
            )
    return class_ids


def _segment_by_anchor(
    texts: list[bytes], width: int, anchor_bytes: int
) -> HashedSpans:
    """Return runs of consecutive windows that share an anchor, each as a start offset and a window count."""
    lengths = np.fromiter(map(len, texts), np.int64)
    offsets = np.cumsum(lengths) - lengths
    window_counts = np.maximum(lengths - width + 1, 0)
    data = b"".join([*texts, bytes(width)])
    slices = (
        data[start : start + _SLICE_WINDOWS + width - 1]
        for start in range(0, lengths.sum() + 1, _SLICE_WINDOWS)
    )
    anchors = np.concatenate(
        [_compute_anchors(part, width, anchor_bytes) for part in slices]
    )

    is_boundary = np.append(True, anchors[1:] != anchors[:-1])
    is_boundary[offsets], is_boundary[offsets + window_counts] = True, True
    starts = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.append(starts[1:], len(anchors))
    # An anchor can recur indefinitely in periodic text, so split runs at the length that one occurrence can span.
    max_run = width - anchor_bytes + 1
    split_counts = np.where(
        starts < (offsets + window_counts)[text_indices],
        -((starts - ends) // max_run),
        0,
    )
    starts = np.repeat(starts, split_counts) + max_run * ranges(0, split_counts)
    text_indices = np.repeat(text_indices, split_counts)
    sizes = np.minimum(np.repeat(ends, split_counts) - starts, max_run)
    keys = mix64(anchors[starts])
    return HashedSpans(text_indices, starts - offsets[text_indices], sizes, keys, keys)


def _compute_anchors(data: bytes, width: int, size: int) -> np.ndarray:
    """Compute the minimum hash over the ``size``-byte substrings of each window of ``data``."""
    uint64_words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - size + 1, np.uint64)
    for offset in [*range(0, size - 8, 8), size - 8]:
        hashes ^= hashes >> 32
        hashes += uint64_words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    covered_bytes = size
    while covered_bytes < width:
        step = min(covered_bytes - size + 1, width - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    return hashes


def _anchor_bytes(width: int) -> int:
    """Return the short anchor length: a third of the window width, and at least one machine word."""
    return max(8, width // 3)


def _substrings(
    texts: list[bytes], text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    spans = zip(text_indices.tolist(), starts.tolist(), ends.tolist(), strict=True)
    return [texts[index][start:end] for index, start, end in spans]


def _text_outside_spans() -> Column:
    """Return the bytes of ``text`` outside its spans. Spark's casts between binary and string preserve the bytes."""
    gap_starts = array_prepend("ends", 0)
    gap_ends = array_append("starts", octet_length("text"))
    parts = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return array_join(parts, "")
