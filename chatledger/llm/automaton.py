"""A word-level suffix automaton that accepts the word sequences repeated in a set of passages.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a
Text", 1985.
"""

import io
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """An automaton serialized to flat buffers so it can be stored in a DataFrame row.

    `words` holds the vocabulary, `states` each state's suffix link and maximum length, and `edges`
    each transition's source, word and target.
    """

    words: bytes
    states: bytes
    edges: bytes

    def matching_statistics(self, passages: Iterable[bytes]) -> np.ndarray:
        """Return the length of the longest match ending at each word of each passage."""
        symbols = {word: symbol for symbol, word in enumerate(self.words.split())}
        link, length = _deserialize_array(self.states).tolist()
        sources, labels, targets = _deserialize_array(self.edges)
        unknown_symbol = len(symbols)
        stride = len(symbols) + 1
        get_transition = dict(
            zip((sources * stride + labels).tolist(), targets.tolist())
        ).get
        match_lengths = []
        for passage in passages:
            state = match_length = 0
            for word in passage.split():
                symbol = symbols.get(word, unknown_symbol)
                while (
                    target := get_transition(state * stride + symbol)
                ) is None and state:
                    state = link[state]
                    match_length = length[state]
                if target is not None:
                    state, match_length = target, match_length + 1
                match_lengths.append(match_length)
        return np.array(match_lengths, np.int64)


def build_repeat_automaton(passages: Iterable[tuple[bytes, int]]) -> SuffixAutomaton:
    """Build an automaton of the word sequences seen at least twice in (passage, count) pairs."""
    symbols: dict[bytes, int] = {}
    sequence, weights = [], []
    for passage_idx, (passage, count) in enumerate(passages):
        encoded = [symbols.setdefault(word, len(symbols)) for word in passage.split()]
        sequence += [*encoded, -1 - passage_idx]
        weights += [count] * len(encoded) + [0]
    transitions, link, length, end_states = _build_suffix_automaton(sequence)

    occurrences = [0] * len(link)
    for state, weight in zip(end_states, weights):
        occurrences[state] = weight
    for state in np.argsort(length)[:0:-1].tolist():
        occurrences[link[state]] += occurrences[state]
    keep_mask = np.array(occurrences) > 1
    keep_mask[0] = True
    new_state_ids = np.cumsum(keep_mask) - 1

    outgoing = [transitions[state] for state in np.flatnonzero(keep_mask).tolist()]
    sources = np.repeat(
        np.arange(len(outgoing)), [len(edge_map) for edge_map in outgoing]
    )
    labels = np.array([label for edge_map in outgoing for label in edge_map], np.int64)
    targets = np.array(
        [target for edge_map in outgoing for target in edge_map.values()], np.int64
    )
    edges = np.stack((sources, labels, new_state_ids[targets]))[:, keep_mask[targets]]
    states = np.stack((new_state_ids[link], length))[:, keep_mask]
    return SuffixAutomaton(
        b" ".join(symbols), _serialize_array(states), _serialize_array(edges)
    )


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array.astype(np.min_scalar_type(array.max(initial=0)), order="C"))
    return buffer.getvalue()


def _deserialize_array(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data)).astype(np.int64)


def _build_suffix_automaton(
    sequence: list[int],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Return per-state transitions, suffix links and lengths, and the state at each position."""
    transitions = [{}]
    link = [-1]
    length = [0]
    end_states = []
    last = 0
    for position, symbol in enumerate(sequence, 1):
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(position)
        end_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = link[state]
        if state < 0:
            continue
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        link[target] = link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
    return transitions, link, length, end_states
