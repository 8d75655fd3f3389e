"""A suffix array over one shard of tokens, with vectorised multi-pattern search."""

import numpy as np

from cepmill.llm.arrays import expand_ranges, run_starts


class SuffixArray:
    """The suffixes of a token sequence in sorted order.

    Negative tokens are separators, which matches never cross. The sequence must end with one.
    """

    def __init__(self, tokens: np.ndarray):
        self._tokens = tokens
        self.order = _sort_suffixes(tokens)
        self._before = tokens[self.order - 1]
        self._changes_before = np.cumsum(np.diff(self._before, prepend=0) != 0)

    def maximal_matches(
        self, patterns: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Find maximal matches for the suffixes of `patterns` at `starts`, one token at a time.

        Returns an array with three rows: the pattern offset, shard offset and length of each match
        that meets its suffix's `min_lengths` entry and cannot be extended in either direction.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        matches, depth = [np.empty((3, 0), np.int64)], 0
        while len(starts):
            targets = patterns[starts + depth]
            new_low = self._first_not_below(targets, low, high, depth)
            new_high = self._first_not_below(
                targets + (targets >= 0), new_low, high, depth
            )
            for first, end in ((low, new_low), (new_high, high)):
                if (match_counts := (end - first) * (min_lengths <= depth)).any():
                    pattern_starts = np.repeat(starts, match_counts)
                    shard_starts = self.order[expand_ranges(first, match_counts)]
                    prev_tokens = patterns[pattern_starts - 1]
                    is_left_maximal = (prev_tokens < 0) | (
                        prev_tokens != self._tokens[shard_starts - 1]
                    )
                    lengths = np.full_like(shard_starts, depth)
                    matches.append(
                        np.stack([pattern_starts, shard_starts, lengths])[
                            :, is_left_maximal
                        ]
                    )
            active = np.flatnonzero(new_high > new_low)
            prev_tokens = patterns[starts[active] - 1]
            active = active[
                ~self._all_follow(prev_tokens, new_low[active], new_high[active])
            ]
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = new_low[active]
            high = new_high[active]
            depth += 1
        return np.concatenate(matches, axis=1)

    def _all_follow(
        self, token: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Check whether `token` precedes every suffix in a range, so no match is left-maximal."""
        is_uniform = self._changes_before[low] == self._changes_before[high - 1]
        return is_uniform & (self._before[low] == token) & (token >= 0)

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary search for each target's lower bound among suffixes sharing a `depth`-token prefix."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self._tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort by prefix doubling, re-sorting only ties. Separators are distinct and rank lowest."""
    size = len(tokens)
    rank = np.arange(size) - size
    order = np.flatnonzero(tokens >= 0)
    tied = np.arange(len(order))
    keys = tokens[order].astype(np.int64)
    prefix_len = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        group_starts = run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=len(tied))
        rank[suffixes] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        suffixes = order[tied]
        keys = rank[suffixes] * (2 * size) + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order
