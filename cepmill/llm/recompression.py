"""Recompression of word sequences: each round replaces runs, then pairs, with new symbols.

A symbol's name is a hash of what it replaces, and a hash of that name assigns it to the left or
right side in pair compression. All tasks therefore build parts of one global grammar without
sharing a dictionary.

Near the boundaries of a passage, the parse depends on the surrounding words. Each symbol therefore
tracks its context: the range of words that determined it. Wherever those words recur, so does the
symbol. A window's anchor is a symbol whose context lies inside the window, combined with that
context. It depends only on the window's words, so identical windows always have the same anchor.

Among symbols spanning at least a fifth of a window, the one with the narrowest context is selected:
it is long enough to be rare and is shared by the most consecutive windows.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cepmill.llm.arrays import combine, run_starts, mix64

# Number of windows processed per batch, sized to keep the arrays in the CPU cache.
_SLICE = 2**15
# Anchor candidates are ranked by a packed integer: score, then part of the name hash, then index.
_SERIAL_BITS = 24
_GRADE_SHIFT = 56
MAX_WINDOW = 127


class _Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering words [start, end) with context [low, high)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_window_anchors(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and start position for each sliding window over the hashed words."""
    num_windows = max(len(words) - window + 1, 0)
    hashes = np.empty(num_windows, np.uint64)
    positions = np.empty(num_windows, np.int64)
    for offset in range(0, num_windows, _SLICE):
        anchors, starts = _select_anchors(
            words[offset : offset + _SLICE + window - 1], window
        )
        hashes[offset : offset + _SLICE], positions[offset : offset + _SLICE] = (
            anchors,
            starts + offset,
        )
    return hashes, positions


def _select_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    size = len(words)
    symbols = _Symbols(*map(np.concatenate, zip(*_build_grammar(words, window))))
    candidates = _select_symbols(
        symbols,
        (symbols.high - symbols.low <= window)
        & (symbols.low >= 0)
        & (symbols.high <= size),
    )
    context_len = candidates.high - candidates.low
    score = np.where(
        5 * (candidates.end - candidates.start) >= window,
        2 * window + 1 - context_len,
        context_len,
    )
    priority = score.astype(np.uint64) << _GRADE_SHIFT
    priority |= (candidates.name >> 32 << _SERIAL_BITS) | np.arange(
        len(priority), dtype=np.uint64
    )

    # Dynamic programming: the best symbol in n words either has all n as its context, or has a
    # context within the first or last n - 1.
    by_context = np.zeros((window, size), np.uint64)
    np.maximum.at(
        by_context.reshape(-1), (context_len - 1) * size + candidates.low, priority
    )
    best = by_context[0]
    for best_at_length in by_context[1:]:
        best = np.maximum(best[:-1], best[1:])
        np.maximum(best, best_at_length[: len(best)], out=best)
    selected = (best & (2**_SERIAL_BITS - 1)).astype(np.int64)
    prefix_sums = np.insert(np.cumsum(words), 0, 0)
    return (
        candidates.name + prefix_sums[candidates.high] - prefix_sums[candidates.low]
    )[selected], candidates.start[selected]


def _build_grammar(words: np.ndarray, window: int) -> Iterator[_Symbols]:
    """Yield the words, then each round's new symbols, until a typical symbol spans a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = _Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    num_rounds = math.ceil(math.log(window, 4 / 3))
    for seed in mix64(np.arange(1, num_rounds + 1, dtype=np.uint64)) | 1:
        symbols, new_indices = _replace_runs(symbols, words)
        yield _select_symbols(symbols, new_indices)
        symbols, new_indices = _replace_pairs(symbols, seed)
        yield _select_symbols(symbols, new_indices)


def _replace_runs(symbols: _Symbols, words: np.ndarray) -> tuple[_Symbols, np.ndarray]:
    first = run_starts(symbols.name)
    last = np.append(first[1:], len(symbols.name)) - 1
    name = symbols.name[first]
    start = symbols.start[first]
    end = symbols.end[last]
    new_indices = np.flatnonzero(last > first)
    name[new_indices] = combine(
        name[new_indices], (last - first)[new_indices].astype(np.uint64)
    )

    # One word is usually enough to show that the adjacent symbol differs. Otherwise, extend the
    # context to include that symbol's context.
    lows, highs = _padded_contexts(symbols)
    extend_left = words.take(start - 1, mode="clip") == words.take(end - 1)
    extend_right = words.take(end, mode="clip") == words.take(start)
    low = np.minimum(lows[first + 1 - extend_left], start - 1)
    high = np.maximum(highs[last + extend_right], end + 1)
    return _Symbols(name, start, end, low, high), new_indices


def _replace_pairs(symbols: _Symbols, seed: np.uint64) -> tuple[_Symbols, np.ndarray]:
    is_left = (symbols.name * seed).view(np.int64) < 0
    starts_pair = np.append(is_left[:-1] & ~is_left[1:], False)
    last = np.flatnonzero(~starts_pair)
    first = np.concatenate([[0], last[:-1] + 1])
    name = symbols.name[first]
    new_indices = np.flatnonzero(last > first)
    name[new_indices] = combine(name[new_indices], symbols.name[last[new_indices]])

    # An unpaired symbol depends on the neighbour it could have paired with, so include that context.
    lows, highs = _padded_contexts(symbols)
    low = lows[first + is_left[first]]
    high = highs[last + is_left[last]]
    return (
        _Symbols(name, symbols.start[first], symbols.end[last], low, high),
        new_indices,
    )


def _padded_contexts(symbols: _Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return `low` left-padded and `high` right-padded for the unknown symbol at each boundary."""
    left_pad = symbols.start[:1] - 1
    right_pad = symbols.end[-1:] + 1
    return np.concatenate([left_pad, symbols.low]), np.concatenate(
        [symbols.high, right_pad]
    )


def _select_symbols(symbols: _Symbols, indexer: np.ndarray) -> _Symbols:
    return _Symbols(*(column[indexer] for column in symbols))
