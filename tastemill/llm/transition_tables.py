"""An array-backed tokenization automaton for vectorized encoding of many words, one byte position at a time."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tastemill.llm.token_automaton import TokenAutomaton


@dataclass(frozen=True)
class TransitionTables:
    """The transitions of a `TokenAutomaton`, plus an Aho-Corasick (1975) matcher for the labels ending at each byte.

    `borders` concatenates the rows of all states, each offset by the `row_after` value of the tokens that lead to it.
    The matcher's nodes are the label prefixes, sorted by length. `edges[n]` packs the parent and last byte of node
    n + 1. `fallbacks[n]` is the failure link of node n: its longest proper suffix that is also a node.
    """

    lengths: np.ndarray
    columns: np.ndarray
    shorter: np.ndarray
    row_after: np.ndarray
    borders: np.ndarray
    edges: np.ndarray
    fallbacks: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, automaton: TokenAutomaton) -> Self:
        width = len(automaton.labels) + 1
        nodes = {
            prefix: n
            for n, prefix in enumerate(
                sorted(sorted([b"", *automaton.longest]), key=len)
            )
        }

        def find_failure_link(prefix: bytes) -> int:
            return next(
                (
                    nodes[prefix[n:]]
                    for n in range(1, len(prefix))
                    if prefix[n:] in nodes
                ),
                0,
            )

        return cls(
            np.array(list(map(len, automaton.labels)), np.int32),
            np.array(automaton.columns, np.int32),
            np.array(automaton.shorter, np.int32),
            np.array(automaton.targets) * width,
            np.concatenate(
                [
                    np.array(row, np.int64) + state * width
                    for state, row in enumerate(automaton.rows)
                ]
            ),
            np.array(
                [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
            ),
            np.array(list(map(find_failure_link, nodes)), np.int32),
            np.array([automaton.longest.get(prefix, 0) for prefix in nodes], np.int32),
        )

    def _match_byte(self, nodes: np.ndarray, next_bytes: np.ndarray) -> None:
        """Advance each node by one byte, in place. Every byte is a label, so falling back to the root always matches."""
        pending = np.arange(len(nodes))
        while len(pending):
            edges = nodes[pending] << 8 | next_bytes[pending]
            children = np.searchsorted(self.edges, edges, "right")
            has_edge = self.edges[children - 1] == edges
            nodes[pending] = np.where(
                has_edge, children, self.fallbacks[nodes[pending]]
            )
            pending = pending[~has_edge]

    def _arcs_into(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        last_tokens: np.ndarray,
    ) -> np.ndarray:
        """Return the token ending at each position that is a valid transition from the state where it starts."""
        tokens, pending = self.longest[nodes], np.arange(len(nodes))
        while len(pending):
            prev_positions = positions[pending] - self.lengths[tokens[pending]]
            # The start state has every transition, so tokens at the start of a word need no check.
            pending, prev_positions = (
                array[prev_positions >= starts[pending]]
                for array in (pending, prev_positions)
            )
            cells = (
                self.row_after[last_tokens[prev_positions]]
                + self.columns[tokens[pending]]
            )
            pending = pending[np.searchsorted(self.borders, cells, "right") % 2 == 1]
            tokens[pending] = self.shorter[tokens[pending]]
        return tokens

    def encode(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Encode the non-empty words between `starts` and `ends`, writing each token to `tokens` at its last byte."""
        by_length = np.argsort(starts - ends, kind="stable")
        last_tokens = np.empty(len(data), np.int32)
        starts, ends, nodes = (
            starts[by_length],
            ends[by_length],
            np.zeros(len(starts), np.int64),
        )
        for offset, n_words in enumerate(
            np.searchsorted(starts - ends, -np.arange((ends - starts).max(initial=0)))
        ):
            positions = starts[:n_words] + offset
            self._match_byte(nodes[:n_words], data[positions])
            last_tokens[positions] = self._arcs_into(
                nodes[:n_words], positions, starts, last_tokens
            )
        while len(ends):
            tokens[ends - 1] = token_ids = last_tokens[ends - 1]
            ends = ends - self.lengths[token_ids]
            starts, ends = starts[ends > starts], ends[ends > starts]
