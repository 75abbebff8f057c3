"""Vectorized word hashing for batches of texts, ignoring case and punctuation."""

import sys
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import regex

from tallyhouse.llm.arrays import GOLDEN_RATIO_64, mix64

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+"
)
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
_CASED = r"\p{Changes_When_Lowercased}"
_SINGLE_CHAR_WORD_FLAG = np.uint32(1 << 31)


@dataclass(frozen=True)
class Words:
    """Alphanumeric word spans in a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    _sums: np.ndarray
    _scales: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        """Find word boundaries and precompute polynomial prefix hashes for hashing any substring."""
        codes = _case_fold_table()[
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        ]
        is_word_char = codes != 0
        is_joinable = (codes != 0) & (codes < _SINGLE_CHAR_WORD_FLAG)
        breaks = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(breaks & is_word_char[1:]) + 1
        ends = np.flatnonzero(breaks & is_word_char[:-1]) + 1
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        powers, inverses = _hash_base_powers(max(20, len(codes).bit_length()))
        return cls(
            bounds,
            starts,
            ends - starts,
            np.cumsum(codes * powers[: len(codes)]),
            inverses[starts],
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(
        self, selection: np.ndarray | slice = slice(None), length: int | None = None
    ) -> np.ndarray:
        """Return a 64-bit hash of each selected word, or of its first ``length`` characters."""
        before_start = self.starts[selection] - 1
        last_index = before_start + (
            self.lengths[selection] if length is None else length
        )
        return mix64(
            (self._sums[last_index] - self._sums[before_start])
            * self._scales[selection]
        )


@cache
def _case_fold_table() -> np.ndarray:
    """Map each code point to lowercase, or to zero for separators. The top bit flags single-character words."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(_CASED, characters):
        table[match.start()] = ord(match[0].lower()[0])
    for match in regex.finditer(_UNSPACED_SCRIPTS, characters):
        table[match.start() : match.end()] |= _SINGLE_CHAR_WORD_FLAG
    for match in regex.finditer(_SEPARATORS, characters):
        table[match.start() : match.end()] = 0
    return table


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of the hash base and their modular inverses."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(1 << bits, GOLDEN_RATIO_64)), np.cumprod(
        np.full(1 << bits, inverse)
    )
