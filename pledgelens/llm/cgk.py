"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding followed by bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each step emits the current
symbol, and a random bit indexed by (step, symbol) decides whether to advance. Two walks misaligned by an edit tend
to resynchronise, so a small edit distance maps to a small Hamming distance. A hash is computed from the symbols
emitted at a few randomly sampled steps (Zhang and Zhang, "EmbedJoin", 2017).

A window has the same length as the items it is compared with and is split into three segments. The walk restarts at
each segment and each hash samples one segment, so an edit affects only its own segment and windows that slide by
one segment can reuse walks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pledgelens.errors import NotConverged
from pledgelens.llm.arrays import mix64
from pledgelens.llm.workers import get_or_create_for_stage

PARTS = 3
# Longer items span multiple windows, and a match in any of them detects the item.
MAX_WINDOW = 384
MIN_WINDOW = 2 * PARTS
MAX_REPETITIONS = 250

_ALPHABET_SIZE = 32
_NUM_SYMBOL_PAIRS = _ALPHABET_SIZE**2
_STEP_BITS = 18
_CALIBRATION_TRIALS = 1000
_UNRELATED_COLLISION_RATE = 1e-6


@dataclass(frozen=True)
class WindowHashFamily:
    """LSH family for one window size. Each repetition has its own embedding and sampled steps."""

    size: int
    samples: int
    repetitions: int

    @property
    def width(self) -> int:
        """Segment length in symbols: one third of the window, rounded down to an even number."""
        return self.size // MIN_WINDOW * 2

    def at_every_start(self, codes: np.ndarray, repetition: int) -> np.ndarray:
        """Hash the segment starting at each position. Used to index items so they match windows at any alignment."""
        return _run_walk(
            self._table(repetition),
            sliding_window_view(_encode_symbol_pairs(codes), self.width).T[::2],
        )

    def along(
        self, codes: np.ndarray, repetitions: Iterable[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each repetition, yield an offset below ``width`` and the hashes of consecutive segments from it."""
        num_segments = len(codes) // self.width
        columns = np.resize(
            _encode_symbol_pairs(codes), (num_segments + 1, self.width)
        ).T.copy()
        for repetition in repetitions:
            # Multiples of the golden ratio spread the offsets evenly for any number of repetitions.
            start = int(repetition * 0.6180339887 % 1 * self.width)
            yield start, _run_walk(
                self._table(repetition),
                [*columns[start:, :-1], *columns[:start, 1:]][::2],
            )

    def _table(self, repetition: int) -> np.ndarray:
        return get_or_create_for_stage(
            _build_walk_table, self.width, self.samples, repetition
        )


def calibrate_hash_family(
    window_size: int,
    items: list[np.ndarray],
    indexed_chars: int,
    edit_rate: float,
    target_recall: float,
) -> WindowHashFamily:
    """Choose enough samples to limit false positives and enough repetitions to reach the target recall.

    Recall is measured on the worst case: items truncated to the window size, with the maximum number of edits allowed
    by ``edit_rate`` applied at random positions. It must exceed the target by one standard error.
    """
    item_prefixes = np.stack([_encode_symbols(item[:window_size]) for item in items])
    symbol_freqs = np.bincount(item_prefixes.ravel()) / item_prefixes.size
    required_symbols = math.log(
        _UNRELATED_COLLISION_RATE / indexed_chars, min(symbol_freqs @ symbol_freqs, 0.5)
    )
    # Nearby steps emit correlated symbols: m samples of w symbols are equivalent to mw / (m + w) independent ones.
    width = window_size / PARTS
    family = WindowHashFamily(
        window_size,
        math.ceil(required_symbols * width / max(width - required_symbols, 1)),
        0,
    )
    rng = np.random.default_rng(window_size)
    trial_length = (3 * PARTS + 2) * family.width
    trials = rng.integers(_ALPHABET_SIZE, size=(_CALIBRATION_TRIALS, trial_length))
    for trial_idx, trial in enumerate(trials):
        edited = _apply_random_edits(
            item_prefixes[trial_idx % len(item_prefixes)],
            int(window_size * edit_rate),
            rng,
        )
        start = family.width + rng.integers(family.width)
        trial[start : start + len(edited)] = edited
    required_recall = min(
        target_recall
        + math.sqrt(target_recall * (1 - target_recall) / _CALIBRATION_TRIALS),
        1,
    )
    detected = np.zeros(_CALIBRATION_TRIALS, bool)
    for repetition, (start, keys) in enumerate(
        family.along(trials.ravel(), range(MAX_REPETITIONS))
    ):
        hits = np.flatnonzero(
            np.isin(keys, family.at_every_start(item_prefixes.ravel(), repetition))
        )
        detected[(start + hits * family.width) // trial_length] = True
        if detected.mean() >= required_recall:
            return replace(family, repetitions=repetition + 1)
    raise NotConverged(
        f"recall at an edit rate of {edit_rate} is {detected.mean()} after {MAX_REPETITIONS} repetitions"
    )


def random_walk(
    width: int, samples: int, repetition: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the advance flags and hash increments (0 for unsampled steps), both indexed by step and symbol.

    A walk averages two steps per symbol. The step count is capped so that most walks do not exhaust their input.
    """
    rng = np.random.default_rng([width, repetition])
    num_steps = math.ceil(2 * width - math.sqrt(2 * width))
    advances = rng.random((num_steps, _ALPHABET_SIZE)) < 0.5
    is_sampled = rng.permutation(num_steps) < samples
    return (
        advances,
        rng.integers(1, 1 << (64 - _STEP_BITS), (num_steps, _ALPHABET_SIZE))
        * is_sampled[:, None],
    )


def _build_walk_table(width: int, samples: int, repetition: int) -> np.ndarray:
    """Build the state transition table for consuming a symbol pair, indexed by arrival step and pair.

    The low bits hold the steps taken, encoded as an offset into this table. The high bits hold the hash increment.
    """
    advances, increments = random_walk(width, samples, repetition)
    deltas = np.zeros((len(advances) + 1, _ALPHABET_SIZE), np.int64)
    for step in reversed(range(len(advances))):
        deltas[step] = (
            (increments[step] << _STEP_BITS)
            + _NUM_SYMBOL_PAIRS
            + np.where(advances[step], 0, deltas[step + 1])
        )
    next_steps = (
        np.arange(len(deltas))[:, None]
        + deltas % (1 << _STEP_BITS) // _NUM_SYMBOL_PAIRS
    )
    return (deltas[:, :, None] + deltas[next_steps]).ravel()


def _run_walk(table: np.ndarray, columns) -> np.ndarray:
    """Hash a batch of strings with a vectorised walk. ``columns[i]`` holds the i-th symbol pair of every string."""
    state = np.zeros(len(columns[0]), np.int64)
    indices = np.empty_like(state)
    deltas = np.empty_like(state)
    for column in columns:
        np.bitwise_and(state, (1 << _STEP_BITS) - 1, out=indices)
        indices += column
        state += table.take(indices, out=deltas, mode="wrap")
    return mix64(state.view(np.uint64) >> _STEP_BITS).view(np.int64)


def _encode_symbols(codes: np.ndarray) -> np.ndarray:
    """Map code points to symbols by their low bits, so that consecutive letters of an alphabet do not collide."""
    return (codes & (_ALPHABET_SIZE - 1)).astype(np.uint8)


def _encode_symbol_pairs(codes: np.ndarray) -> np.ndarray:
    """Encode each symbol and its successor as a single integer."""
    symbols = _encode_symbols(codes).astype(np.uint16)
    return symbols * _ALPHABET_SIZE + np.roll(symbols, -1)


def _apply_random_edits(
    symbols: np.ndarray, edits: int, rng: np.random.Generator
) -> list[int]:
    edited = symbols.tolist()
    for op, rel_pos, shift in zip(
        rng.integers(3, size=edits),
        rng.random(edits),
        rng.integers(1, _ALPHABET_SIZE, edits),
    ):
        index = int(rel_pos * len(edited))
        new_symbol = (edited[index] + shift) % _ALPHABET_SIZE
        edited[index : index + 1] = ([], [new_symbol], [edited[index], new_symbol])[op]
    return edited
