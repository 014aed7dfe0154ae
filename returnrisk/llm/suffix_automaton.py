"""Array-backed suffix automaton (Blumer et al., 1985) for one shard of the reference set."""

from itertools import chain
from typing import NamedTuple, Self

import numpy as np

from returnrisk.llm.words import lengths_to_offsets

_MARK, _SEPARATOR = -2, -1


class SuffixAutomaton(NamedTuple):
    """Accepts every substring of the indexed sequences and tracks which occur more than once.

    Transitions are encoded as ``state * (len(alphabet) + 1) + symbol_id`` in the sorted ``edges``
    array, with their destination states in ``targets``. For each state, ``links`` holds its suffix
    link, ``lengths`` the length of its longest string, and ``repeated`` whether its strings repeat.
    """

    alphabet: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    repeated: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, sizes: np.ndarray, frequencies: np.ndarray
    ) -> Self:
        """Build an automaton from sequences with the given ``sizes`` and ``frequencies``.

        The sequences are joined with separators and prefixed with a unique sentinel. State i then
        represents the first i symbols and has a single transition to state i + 1, so only the root
        and cloned states need transition tables.
        """
        alphabet, symbol_ids = np.unique(symbols, return_inverse=True)
        joined = np.append(
            _MARK, np.insert(symbol_ids, lengths_to_offsets(sizes)[1:], _SEPARATOR)
        )
        text = joined.tolist()
        n_prefixes = len(joined) + 1
        transitions = [None] * n_prefixes
        links = [0] * n_prefixes
        lengths = list(range(n_prefixes))
        transitions[0], links[0] = {}, -1
        for new_state, symbol_id in enumerate(text[1:], start=2):
            state = links[new_state - 1]
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol_id, new_state))
                == new_state
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[new_state] = target
                continue
            transitions.append(
                {text[target]: target + 1}
                if target < n_prefixes
                else transitions[target].copy()
            )
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            links[target] = links[new_state] = clone = len(links) - 1
            while state >= 0 and transitions[state][symbol_id] == target:
                transitions[state][symbol_id] = clone
                state = links[state]

        tables = [transitions[0], *transitions[n_prefixes:]]
        table_states = np.append(0, np.arange(n_prefixes, len(transitions)))
        sources = np.append(
            np.arange(n_prefixes - 1), np.repeat(table_states, list(map(len, tables)))
        )
        edge_labels = np.append(
            joined, np.fromiter(chain.from_iterable(tables), np.int64)
        )
        table_targets = np.fromiter(
            chain.from_iterable(map(dict.values, tables)), np.int32
        )
        targets = np.append(np.arange(1, n_prefixes, dtype=np.int32), table_targets)[
            edge_labels >= 0
        ]
        edges = (sources * (len(alphabet) + 1) + edge_labels)[edge_labels >= 0]
        order = np.argsort(edges)
        # Clones have multiple end positions, so they are always repeated. Any other state has one
        # end position per occurrence of its sequence.
        repeated = np.ones(len(transitions), dtype=bool)
        repeated[2:n_prefixes] = np.repeat(frequencies > 1, sizes + 1)
        links = np.array(links, np.int32).clip(0)
        lengths = np.array(lengths, np.int32)
        return cls(alphabet, edges[order], targets[order], links, lengths, repeated)

    def matching_statistics(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring ending at each position.

        ``symbols`` holds concatenated sequences of the given ``sizes``. Matching is vectorized
        across sequences, advancing each by one symbol per step.
        """
        symbol_ids = np.searchsorted(self.alphabet, symbols)
        symbol_ids[self.alphabet.take(symbol_ids, mode="clip") != symbols] = len(
            self.alphabet
        )
        offsets = lengths_to_offsets(sizes)[:-1]
        statistics = np.zeros(len(symbols), np.int32)
        states = np.zeros(len(sizes), np.int64)
        match_lengths = np.zeros(len(sizes), np.int32)
        for step in range(sizes.max(initial=0)):
            active = pending = np.flatnonzero(sizes > step)
            while len(pending):
                edge_keys = (
                    states[pending] * (len(self.alphabet) + 1)
                    + symbol_ids[offsets[pending] + step]
                )
                edge_idx = np.searchsorted(self.edges, edge_keys)
                has_edge = self.edges.take(edge_idx, mode="clip") == edge_keys
                advancing = pending[has_edge]
                pending = pending[~has_edge & (states[pending] > 0)]
                states[advancing] = self.targets[edge_idx[has_edge]]
                match_lengths[advancing] += 1
                states[pending] = self.links[states[pending]]
                match_lengths[pending] = self.lengths[states[pending]]
            active_states = states[active]
            suffix_lengths = self.lengths[self.links[active_states]]
            statistics[offsets[active] + step] = np.where(
                self.repeated[active_states], match_lengths[active], suffix_lengths
            )
        return statistics
