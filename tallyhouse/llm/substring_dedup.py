"""Word-level substring deduplication across documents, using Rabin-Karp rolling hashes."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import MIX_MULTIPLIERS, mix64, ranges
from tallyhouse.llm.repeats import (
    HashedSpans,
    to_keyed_texts,
    find_repeated_spans,
    span_structs,
    with_spans,
)
from tallyhouse.llm.tasks import iter_chunks, map_batches

_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_windows(
    documents: DataFrame, window_words: int = 13, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a sliding window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and are not normalized. Every window in the input is hashed and
    counted, so the first occurrence of a passage is kept and all later ones are removed. Windows are compared
    by hash, with a collision probability of about 1 in 10^13 per window regardless of corpus size.

    Texts that are shorter than a window or have a null id are excluded from matching. Repeats within a document
    are kept. Rows that share an id are not deduplicated against each other, and each produces an output row.

    Args:
        passes: number of passes over the corpus. More passes reduce peak shuffle space.

    Returns:
        Per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal, and ``removed``, the maximal
        word spans from ``start`` to ``end`` (exclusive). Each word is removed with its trailing whitespace.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("window_words and passes must be at least 1")
    texts = to_keyed_texts(documents)
    hash_fn = partial(_hash_windows, width=window_words)
    spans = find_repeated_spans(
        texts, hash_fn, bytes_per_piece=6, with_first=False, passes=passes
    )
    schema = (
        "doc_id long, text string, n_words long, starts array<int>, ends array<int>"
    )
    deduplicated = map_batches(with_spans(texts, spans), _remove_spans, schema)
    return deduplicated.select(
        "doc_id", "text", "n_words", span_structs().alias("removed")
    )


def rolling_hashes(tokens: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """Compute the polynomial hash modulo 2^64 of each window of ``width`` tokens, in constant time per window."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(tokens * np.cumprod(np.full(len(tokens), inverse)))
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * np.cumprod(
        np.full(len(tokens), base)
    )[width - 1 :]


def _hash_windows(texts: list[bytes], width: int) -> HashedSpans:
    words = [text.split() for text in texts]
    word_counts = np.fromiter(map(len, words), np.int64)
    tokens = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, word_counts.sum()
    )
    window_counts = np.maximum(word_counts - width + 1, 0)
    window_starts = ranges(np.cumsum(word_counts) - word_counts, window_counts)
    keys, routing_hashes = (
        rolling_hashes(tokens, width, base)[window_starts] for base in MIX_MULTIPLIERS
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    return HashedSpans(
        text_indices,
        ranges(0, window_counts),
        np.full(len(keys), width),
        keys,
        mix64(routing_hashes),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in iter_chunks(batches, "text"):
        texts, starts, ends = (
            chunk[name].to_pylist() for name in ("text", "starts", "ends")
        )
        deduplicated = list(map(_remove_word_spans, texts, starts, ends))
        yield [
            chunk["doc_id"],
            deduplicated,
            [len(text.split()) for text in texts],
            chunk["starts"],
            chunk["ends"],
        ]


def _remove_word_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    if not starts:
        return text
    words = _WORD_WITH_TRAILING_SPACE.findall(text)
    retained_spans = (
        words[start:end]
        for start, end in zip([0, *ends], [*starts, len(words)], strict=True)
    )
    return text[: len(text) - len(text.lstrip())] + b"".join(
        chain.from_iterable(retained_spans)
    )
