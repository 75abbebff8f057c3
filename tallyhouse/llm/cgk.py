"""Locality-sensitive hashing (LSH) for edit distance, and exact edit distance computation.

Uses the CGK embedding from Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing
Edit Distance in the Low Distance Regime" (2016). At each step, a random walk emits the current symbol and
advances by a random bit that depends only on the step and the symbol. Walks over similar sequences diverge at
an edit and quickly realign, which maps edit distance to Hamming distance, where coordinate sampling is an LSH.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_RATIO_64

# Number of embedding coordinates sampled per LSH key, and number of keys per embedding.
SAMPLES_PER_KEY = 4
KEYS_PER_WALK = 4
TRIALS = 1000
MAX_WALKS = 4096

# Symbol that a walk reads past the end of its sequence.
PADDING = np.uint64(0)


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding for a fixed window size, and the coordinates sampled by each of its LSH keys."""

    coins: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def draw(cls, size: int, rng: np.random.Generator) -> "Walk":
        """Sample a walk of ``2 * size`` steps, about enough to traverse a window. Later steps are mostly padding."""
        steps = 2 * size
        samples = [
            rng.choice(steps, SAMPLES_PER_KEY, replace=steps < SAMPLES_PER_KEY)
            for _ in range(KEYS_PER_WALK)
        ]
        return cls(_random_symbols(rng, steps), np.array(samples).T)


def embed(windows: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """Return embeddings indexed by (step, walk, window). ``coins`` has one row per walk, ``windows`` one per window."""
    padded = np.pad(
        windows,
        ((0, 0), (0, coins.shape[1] - windows.shape[1])),
        constant_values=PADDING,
    )
    positions = np.tile(np.arange(len(windows)) * padded.shape[1], (len(coins), 1))
    embeddings = np.empty((coins.shape[1], *positions.shape), np.uint64)
    for symbols, multipliers in zip(embeddings, coins.T, strict=True):
        padded.take(positions, out=symbols, mode="clip")
        positions += (symbols * multipliers[:, None] >> 63).view(np.int64)
    return embeddings


def compute_lsh_keys(windows: np.ndarray, walks: list[Walk]) -> np.ndarray:
    """Return the LSH keys of ``windows``, with one row per hash table and one column per window."""
    coins = np.array([walk.coins for walk in walks])
    embeddings = embed(windows, coins)
    walk_indices = np.arange(len(walks))[:, None]
    keys = np.arange(len(walks) * KEYS_PER_WALK, dtype=np.uint64).reshape(
        len(walks), KEYS_PER_WALK, 1
    )
    for steps in np.stack([walk.coordinates for walk in walks], axis=1):
        keys = (keys + embeddings[steps, walk_indices]) * GOLDEN_RATIO_64
    return keys.reshape(-1, len(windows))


def calibrate_walks(
    size: int, max_edits: int, target_recall: float, seed: int
) -> list[Walk]:
    """Sample walks until a ``target_recall`` fraction of windows collide with a copy that has ``max_edits`` edits.

    The theoretical distortion bound is too loose to be useful, so recall is measured on random sequences.
    """
    rng = np.random.default_rng([seed, size])
    originals = _random_symbols(rng, (TRIALS, size + max_edits))
    edited = np.array(
        [_apply_random_edits(symbols, size, max_edits, rng) for symbols in originals]
    )
    walks, missed = [], np.arange(TRIALS)
    while len(missed) > (1 - target_recall) * TRIALS:
        if len(walks) == MAX_WALKS:
            raise ValueError(
                f"a recall of {target_recall} is out of reach for {max_edits} edits in {size} words"
            )
        walks.append(Walk.draw(size, rng))
        keys = compute_lsh_keys(
            np.vstack([originals[missed, :size], edited[missed]]), walks[-1:]
        )
        missed = missed[np.not_equal(*np.hsplit(keys, 2)).all(axis=0)]
    return walks


def substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit-vector method, 1999)."""
    symbol_masks = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _random_symbols(
    rng: np.random.Generator, shape: int | tuple[int, int]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1


def _apply_random_edits(
    symbols: np.ndarray, size: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions to the first ``size`` symbols and truncate to ``size``."""
    edited = symbols.tolist()
    positions = np.sort(rng.choice(size, min(num_edits, size), replace=False))[::-1]
    for pos, op, symbol in zip(
        positions,
        rng.integers(3, size=num_edits),
        _random_symbols(rng, num_edits).tolist(),
    ):
        edited[pos : pos + 1] = ([symbol, edited[pos]], [], [symbol])[op]
    return np.array(edited[:size], np.uint64)
