"""Byte-level BPE encoding and decoding of documents. Neither requires a shuffle."""

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.tasks import iter_chunks, select_document_texts, map_batches
from tallyhouse.llm.transducer import MergeTransducer, Utf8StreamDecoder

# Pre-tokenization regex of the public 50k byte-level vocabularies. Each match is a piece; tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits of the per-worker token ID cache: maximum number of pieces and maximum piece length.
CACHED_PIECES, CACHED_PIECE_CHARS = 200_000, 32
_DECODE_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A BPE rank file (one Base64-encoded token and its rank per line) and its pre-tokenization pattern.

    A token's rank is also its ID.
    """

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file. Its contents are broadcast, so executors do not need a copy of the file."""
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        """Return the token-to-rank mapping, which must cover all 256 single-byte tokens."""
        lines = (line.split() for line in self.rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return ranks


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of each document and return ``doc_id`` and ``token_ids``.

    No special tokens are used. Null or empty text produces an empty array. Rows are encoded
    independently, so null and duplicate ``doc_id`` values are preserved.
    """
    return _map_with_tokenizer(
        select_document_texts(documents),
        "text",
        vocabulary,
        "token_ids array<int>",
        _encode_batch,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null or unknown token IDs and invalid UTF-8 bytes decode to U+FFFD.
    """
    df = encoded.select(col("doc_id").cast("long"), col("token_ids").cast("array<int>"))
    return _map_with_tokenizer(
        df.toDF("doc_id", "token_ids"),
        "token_ids",
        vocabulary,
        "text string",
        _decode_batch,
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``token_ids``, the decoded ``text`` and ``is_lossless``."""

    def round_trip_batch(tokenizer: Tokenizer, texts: pa.Array) -> list:
        [ids] = _encode_batch(tokenizer, texts)
        [decoded] = _decode_batch(tokenizer, ids)
        return [ids, decoded, list(map(str.__eq__, decoded, texts.to_pylist()))]

    schema = "token_ids array<int>, text string, is_lossless boolean"
    return _map_with_tokenizer(
        select_document_texts(documents), "text", vocabulary, schema, round_trip_batch
    )


class Tokenizer(dict):
    """Per-worker BPE encoder and decoder. The dict caches each piece's token IDs as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks()
        self._pattern = regex.compile(vocabulary.pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._transducer = MergeTransducer(self._ranks)

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token IDs."""
        return np.frombuffer(
            b"".join(
                map(self.__getitem__, self._pattern.findall(text, concurrent=False))
            ),
            np.int32,
        )

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters completed by each chunk of token IDs, then flush any incomplete UTF-8 sequence."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for ids in chunks:
            yield decoder.feed(
                b"".join(self._tokens[np.clip(ids, -1, unknown_id)].tolist())
            )
        yield decoder.close()

    @cached_property
    def _tokens(self) -> np.ndarray:
        """Lookup table from token ID to bytes. The last entry is the fallback for out-of-range IDs."""
        tokens = np.full(
            max(self._ranks.values()) + 2, "\N{REPLACEMENT CHARACTER}".encode(), object
        )
        tokens[list(self._ranks.values())] = np.array(list(self._ranks), object)
        return tokens


@lru_cache(maxsize=1)
def _get_cached_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    """Return this worker's tokenizer. Spark reuses Python workers, so cached transitions persist across tasks."""
    return Tokenizer(vocabulary)


def _map_with_tokenizer(
    df: DataFrame, column: str, vocabulary: Vocabulary, schema: str, batch_fn: Callable
) -> DataFrame:
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, column):
            yield [
                chunk["doc_id"],
                *batch_fn(
                    _get_cached_tokenizer(broadcast_vocabulary.value), chunk[column]
                ),
            ]

    return map_batches(df, process_batches, f"doc_id long, {schema}")


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> list:
    ids = [tokenizer.encode(text) for text in texts.to_pylist()]
    return [to_list_array(np.concatenate(ids), np.cumsum([0, *map(len, ids[:-1])]))]


def _decode_batch(tokenizer: Tokenizer, lists: pa.Array) -> list:
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0))
    texts = []
    for ids in np.split(lists.flatten().fill_null(-1).to_numpy(), end_offsets[:-1]):
        chunks = (
            ids[start : start + _DECODE_CHUNK_SIZE]
            for start in range(0, len(ids), _DECODE_CHUNK_SIZE)
        )
        texts.append("".join(tokenizer.decode_stream(chunks)))
    return [texts]
