"""Suffix automata for greedily parsing texts into the longest substrings of a reference text."""

import numpy as np

# Long inputs are split into lanes of this length for vectorised parsing.
_LANE_LENGTH = 256


def build_automaton_edges(text: bytes) -> np.ndarray:
    """Build the suffix automaton's transitions as (state, byte, next state). State 0 is the root."""
    transitions: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, max_length: int) -> int:
        transitions.append(outgoing)
        link.append(suffix_link)
        length.append(max_length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, length[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = link[state]
        if state < 0:
            continue
        link[last] = target = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = add_state(
                dict(transitions[target]), link[target], length[state] + 1
            )
            link[last] = link[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def build_transition_table(
    edges: np.ndarray, byte_to_symbol: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Build a dense transition table in which a mismatching byte starts the next phrase.

    The first `alphabet_size` rows are phrase-start states, one per symbol, followed by the
    automaton's own states. Entries are row offsets into the flattened table.
    """
    source = edges[:, 0] + alphabet_size
    symbol = byte_to_symbol[edges[:, 1]]
    target = edges[:, 2] + alphabet_size
    table = np.empty((target.max() + 1, alphabet_size), np.int32)
    table[:] = np.arange(alphabet_size) * alphabet_size
    table[source, symbol] = target * alphabet_size
    from_root = source == alphabet_size
    table[symbol[from_root]] = table[target[from_root]]
    return table


def find_phrase_starts(table: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the phrase starts in the greedy longest-match parse of `text`.

    Each lane is parsed speculatively, assuming it starts a phrase. It is then reparsed from the
    actual state until the two parses converge, so the result matches a single sequential pass.
    """
    alphabet_size = table.shape[1]
    transitions = table.reshape(-1)
    lanes = np.ascontiguousarray(
        np.pad(text, (0, -len(text) % _LANE_LENGTH)).reshape(-1, _LANE_LENGTH).T
    )
    states = np.empty(lanes.shape, np.int32)
    states[0] = lanes[0].astype(np.int32) * alphabet_size
    for step in range(1, _LANE_LENGTH):
        transitions.take(states[step - 1] + lanes[step], out=states[step], mode="clip")

    states = states.T.flatten()[: len(text)]
    unverified = np.arange(_LANE_LENGTH, len(text), _LANE_LENGTH)
    for _ in range(_LANE_LENGTH):
        actual = transitions[states[unverified - 1] + text[unverified]]
        differs = (actual != states[unverified]) & (unverified + 1 < len(text))
        states[unverified] = actual
        unverified = unverified[differs] + 1
    _reparse_sequentially(transitions.data, states.data, text.data, unverified.tolist())
    return states < alphabet_size * alphabet_size


def _reparse_sequentially(
    transitions: memoryview, states: memoryview, text: memoryview, unverified: list[int]
) -> None:
    """Fix the remaining states in one linear pass, as parses of periodic text may never converge."""
    for pos in unverified:
        while (
            pos < len(text)
            and (actual := transitions[states[pos - 1] + text[pos]]) != states[pos]
        ):
            states[pos] = actual
            pos += 1
