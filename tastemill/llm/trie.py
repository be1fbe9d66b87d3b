"""A double-array trie over byte strings (Aoe, 1989) with vectorized prefix search from many start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

_FREE_SLOT = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which state s transitions on byte b to t = base[s] + b if check[t] == s.

    `value[s]` is the value of the key ending at state s, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> Self:
        """Build the trie, placing each state's children at the first offset where all their slots are free."""
        occupied = bytearray(b"\1" * 256)
        bases = {}
        parents = {}
        values = {}
        queue = deque([(0, 0, sorted(entries))])
        search_start = 0
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, key=lambda key: key[depth])
            }
            if not children:
                continue
            if any(occupied[-512:]):
                occupied.extend(bytes(4096))
            # Single-child states fill earlier gaps, so states with several children can skip those gaps.
            min_byte = min(children)
            slot = occupied.find(0, search_start if len(children) > 1 else 0)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            bases[state], search_start = slot - min_byte, max(search_start, slot)
            for byte, group in children.items():
                child = bases[state] + byte
                occupied[child], parents[child] = 1, state
                queue.append((child, depth + 1, group))

        def to_array(by_state: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(by_state)] = list(by_state.values())
            return array

        return cls(
            to_array(bases, 0), to_array(parents, _FREE_SLOT), to_array(values, -1)
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each key length 1, 2, ..., yield the indices into `starts` that match a key, and the keys' values.

        `data` must end with a sentinel byte that does not occur in any key.
        """
        indices = np.arange(len(starts), dtype=np.int32)
        states = np.zeros(len(starts), np.int32)
        while len(indices):
            targets = self.base.take(states) + data.take(starts)
            active = np.flatnonzero(self.check.take(targets) == states)
            indices = indices.take(active)
            states = targets.take(active)
            starts = starts.take(active) + 1
            values = self.value.take(states)
            matched = np.flatnonzero(values >= 0)
            yield indices.take(matched), values.take(matched)
