"""Byte-pair encoding (BPE) as a finite-state transducer, plus an incremental UTF-8 decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is a valid encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The merges therefore compile to a
nondeterministic transducer that guesses token boundaries and validates each pair. Full determinisation would
produce too many states, so states are built lazily as the input reaches them.
"""

from bisect import bisect_right
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

# The transition cache is cleared at this size. This bounds memory and never changes the output.
MAX_TRANSITIONS = 300_000

_NO_MERGE_RANK = 1 << 62


class _State(dict):
    """Candidate tokenizations of the pending bytes, with outgoing transitions keyed by the next byte.

    Each candidate in ``guesses`` holds complete token ids and a prefix of the next token. The last has no prefix.
    """

    __slots__ = ("guesses",)

    def __init__(self, guesses: tuple[tuple[tuple[int, ...], bytes], ...]) -> None:
        self.guesses = guesses


class MergeTransducer:
    """Single-pass BPE encoder that emits each token as soon as all candidate tokenizations agree on it."""

    def __init__(
        self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._sorted_tokens = [*sorted(ranks), b""]
        self._merges = lru_cache(maxsize=None)(self._compile_merges)
        self._states: dict[tuple, _State] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece of text as token ids. A piece that is already in the vocabulary is not split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        emitted, state = self.read(piece, self.start)
        return emitted + self.finish(state)

    def read(self, data: bytes, state: _State) -> tuple[list[int], _State]:
        """Consume ``data`` and return the finalized token ids and the state to resume from."""
        emitted = []
        for byte in data:
            output, state = state.get(byte) or self._determinise(state, byte)
            emitted += output
        return emitted, state

    @staticmethod
    def finish(state: _State) -> list[int]:
        """Return the pending token ids to emit if the input ends in this state."""
        return list(state.guesses[-1][0])

    def _determinise(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        """Run one step of the subset construction: advance every candidate and emit their common prefix."""
        if self._transitions >= self._max_transitions:
            self._forget()
        candidates = []
        complete_ids = None
        next_byte = bytes([byte])
        for ids, prefix in state.guesses:
            prefix += next_byte
            if self._begins_token(prefix):
                candidates.append((ids, prefix))
            rank = self._ranks.get(prefix) if complete_ids is None else None
            if (
                rank is not None
                and self._merges(rank)
                and (not ids or self._may_follow(ids[-1], rank))
            ):
                complete_ids = (*ids, rank)
        candidates.append((complete_ids, b""))
        output = commonprefix([ids for ids, _ in candidates])
        remaining = tuple((ids[len(output) :], prefix) for ids, prefix in candidates)
        if remaining not in self._states:
            self._states[remaining] = _State(remaining)
        self._transitions += 1
        state[byte] = output, self._states[remaining]
        return state[byte]

    def _begins_token(self, prefix: bytes) -> bool:
        tokens = self._sorted_tokens
        return tokens[bisect_right(tokens, prefix, hi=len(tokens) - 1)].startswith(
            prefix
        )

    def _compile_merges(self, rank: int) -> list[tuple[int, bytes, bytes]]:
        """Return a token's merge ranks, each with the first and last part before the merge. Empty if unreachable."""
        parts = [bytes([byte]) for byte in self._tokens[rank]]
        merges = []
        while len(parts) > 1:
            min_rank, i = min(
                (self._ranks.get(a + b, _NO_MERGE_RANK), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if min_rank == _NO_MERGE_RANK:
                return []
            merges.append((min_rank, parts[0], parts[-1]))
            parts[i : i + 2] = [self._tokens[min_rank]]
        return [*merges, (_NO_MERGE_RANK, parts[0], parts[0])]

    def _may_follow(self, left: int, right: int) -> bool:
        """Check that two adjacent tokens form before any merge crosses their boundary. Ties merge leftmost first."""
        left_merges = iter(self._merges(left))
        right_merges = iter(self._merges(right))
        (left_rank, _, last), (right_rank, first, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_rank = self._ranks.get(last + first, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            if left_rank <= right_rank:
                left_rank, _, last = next(left_merges)
            else:
                right_rank, first, _ = next(right_merges)

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self.start = _State((((), b""),))
        self._states, self._transitions = {self.start.guesses: self.start}, 0


# Well-formed UTF-8 per table 3-7 of the Unicode standard, as (state, min byte, max byte, next state).
_UTF8_RULES = (
    ("ready", 0xC2, 0xDF, "1 more"),
    ("ready", 0xE0, 0xE0, "after E0"),
    ("ready", 0xE1, 0xEC, "2 more"),
    ("ready", 0xED, 0xED, "after ED"),
    ("ready", 0xEE, 0xEF, "2 more"),
    ("ready", 0xF0, 0xF0, "after F0"),
    ("ready", 0xF1, 0xF3, "3 more"),
    ("ready", 0xF4, 0xF4, "after F4"),
    ("after E0", 0xA0, 0xBF, "1 more"),
    ("after ED", 0x80, 0x9F, "1 more"),
    ("after F0", 0x90, 0xBF, "2 more"),
    ("after F4", 0x80, 0x8F, "2 more"),
    ("3 more", 0x80, 0xBF, "2 more"),
    ("2 more", 0x80, 0xBF, "1 more"),
    ("1 more", 0x80, 0xBF, "ready"),
)
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, low, high, next_state in _UTF8_RULES
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete character until its last byte arrives."""

    def __init__(self) -> None:
        self._state, self._held = "ready", b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``. Invalid bytes are replaced with U+FFFD."""
        # An incomplete character has at most three bytes, so earlier bytes cannot affect the state.
        state, pending_len = (
            (self._state, len(self._held)) if len(data) <= 3 else ("ready", 0)
        )
        for byte in data[-3:]:
            if (state, byte) not in _UTF8_TRANSITIONS:
                state, pending_len = "ready", 0
            state = _UTF8_TRANSITIONS.get((state, byte), "ready")
            pending_len = 0 if state == "ready" else pending_len + 1
        data = self._held + data
        self._state, self._held = state, data[len(data) - pending_len :]
        return data[: len(data) - pending_len].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer and reset the decoder. An incomplete character is replaced with U+FFFD."""
        pending, self._state, self._held = self._held, "ready", b""
        return pending.decode(errors="replace")
