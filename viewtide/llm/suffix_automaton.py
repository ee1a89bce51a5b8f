"""A word-level suffix automaton for finding phrases that occur more than once in a set of passages."""

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtide.llm.batches import find, lengths_to_offsets, segment_ids


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, which are cheap to broadcast and allow vectorized matching.

    ``edges`` holds the sorted transition keys (``state << 32 | word``) and ``targets`` their target states. Each state
    has a suffix link, the length of its longest phrase, and the length of that phrase's longest repeated suffix.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    repeated_lengths: np.ndarray

    def matching_statistics(self, passages: pa.Array) -> np.ndarray:
        """Return the length of the longest repeated phrase ending at each word, flattened across passages.

        A phrase is repeated if it occurs at least twice in the indexed text.
        """
        tokens = pc.split_pattern(passages, " ")
        word_ids = (
            pc.index_in(tokens.flatten(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        statistics = np.zeros(len(word_ids), np.int32)
        pos, stop = offsets[:-1], offsets[1:]
        state, match_length = np.zeros((2, len(pos)), np.int64)
        while len(pos):
            edge = find(self.edges, state << 32 | word_ids[pos])
            found = edge >= 0
            # If there is no transition, follow the suffix link and retry the same word.
            should_advance = found | (state == 0)
            state = np.where(found, self.targets[edge], self.links[state]).astype(
                np.int64
            )
            match_length = np.where(found, match_length + 1, self.lengths[state])
            statistics[pos] = np.minimum(match_length, self.repeated_lengths[state])
            pos = pos + should_advance
            active = pos < stop
            pos = pos[active]
            stop = stop[active]
            state = state[active]
            match_length = match_length[active]
        return statistics


def build_automaton(
    passages: pa.Array, passage_counts: Sequence[int]
) -> SuffixAutomaton:
    """Build an automaton from one or more single-spaced passages, weighted by their occurrence counts.

    Uses the online construction of Blumer et al. (1985), restarting from the root for each passage.
    """
    tokens = pc.split_pattern(passages, " ")
    encoded = tokens.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy().tolist()
    transitions = [{}]
    links = [-1]
    lengths = [0]
    counts = [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        lengths.append(length)
        counts.append(0)
        return len(links) - 1

    def get_or_clone_target(state: int, word_id: int) -> int:
        """Return the state whose longest phrase is that of ``state`` plus ``word_id``, cloning it if needed."""
        target = transitions[state][word_id]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            transitions[target].copy(), links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(word_id) == target:
            transitions[state][word_id] = clone
            state = links[state]
        return clone

    for (start, stop), weight in zip(
        pairwise(tokens.offsets.to_pylist()), passage_counts
    ):
        last = 0
        for word_id in word_ids[start:stop]:
            if word_id in transitions[last]:
                last = get_or_clone_target(last, word_id)
            else:
                state, last = last, add_state({}, 0, lengths[last] + 1)
                while state >= 0 and word_id not in transitions[state]:
                    transitions[state][word_id] = last
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, word_id)
            counts[last] += weight

    links[0] = 0
    edges = segment_ids(
        [len(outgoing) for outgoing in transitions]
    ) << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    order = np.argsort(edges)
    state_arrays = (
        np.array(values, np.int32)
        for values in (links, lengths, _repeated_lengths(links, lengths, counts))
    )
    return SuffixAutomaton(
        encoded.dictionary, edges[order], targets[order], *state_arrays
    )


def _repeated_lengths(
    links: list[int], lengths: list[int], counts: list[int]
) -> list[int]:
    """Propagate ``counts`` along suffix links in place, then return each state's longest repeated suffix length."""
    states_by_length = np.argsort(lengths)[1:].tolist()
    for state in reversed(states_by_length):
        counts[links[state]] += counts[state]
    repeated_lengths = [0] * len(links)
    for state in states_by_length:
        repeated_lengths[state] = (
            lengths[state] if counts[state] > 1 else repeated_lengths[links[state]]
        )
    return repeated_lengths
