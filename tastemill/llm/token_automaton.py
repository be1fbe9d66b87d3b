"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

Construction starts from a single state with a self-loop for each byte and applies one gadget per BPE merge, in merge
order (Berglund, Martens and van der Merwe, 2024; Cognetta and Okazaki, 2025). Each word then corresponds to exactly
one path, whose labels are its encoding, so merges never have to be replayed on the input text.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

START, NO_STATE, NO_TOKEN = 0, -1, -1


def _merges_to_ids(
    vocabulary: Mapping[bytes, int], merges: Iterable[tuple[bytes, bytes]]
) -> list[tuple[int, int, int]]:
    """Validate the merges and convert each to a (left, right, merged) tuple of token ids."""
    known_tokens = {bytes([byte]) for byte in range(256)}
    merge_ids = []
    if not known_tokens <= vocabulary.keys():
        raise ValueError("The vocabulary must have a token for each of the 256 bytes")
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
            or left + right not in vocabulary
        ):
            raise ValueError(
                f"Merging {left!r} and {right!r} must make a new token of the vocabulary from older ones"
            )
        known_tokens.add(left + right)
        merge_ids.append(
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
        )
    return merge_ids


class _AutomatonBuilder:
    """Builds the automaton incrementally, one merge gadget at a time.

    All transitions with the same label share a target state, so a state is represented by the labels it excludes.
    Labels are assigned to columns so that each token is followed by all tokens that later merges create by extending
    it to the right. A gadget therefore excludes one contiguous column range, and a state's row holds the sorted
    boundaries of its excluded ranges.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
        n_ids: int,
    ):
        self._widths = [1] * n_ids
        for left, _, merged in reversed(merges):
            self._widths[left] += self._widths[merged]
        self.columns = [0] * n_ids
        self._ends = [0] * n_ids
        for token, end in zip(
            byte_ids, accumulate(self._widths[token] for token in byte_ids)
        ):
            self.columns[token], self._ends[token] = end - self._widths[token], end
        self.start = array("H" if n_ids < 2**16 else "I")
        self.after = dict.fromkeys(byte_ids, self.start)

    def apply_gadget(self, left: int, right: int, merged: int) -> None:
        """Replace each path `left`, `right` with a single `merged` transition.

        `left` is redirected to a copy of its target state that excludes `right`. If `left` and `right` are the same
        token, the copy also excludes `merged`, because merges apply from left to right.
        """
        start = self.columns[right]
        end = self._ends[right]
        self._ends[merged] = self._ends[left]
        self._ends[left] = self.columns[merged] = (
            self._ends[merged] - self._widths[merged]
        )
        if (
            left in self.after
            and right in self.after
            and bisect_right(row := self.after[left], start) % 2 == 0
        ):
            lo = bisect_left(row, start)
            hi = bisect_right(row, end)
            boundaries = [start] * (lo % 2 == 0) + [end] * (hi % 2 == 0)
            self.after[merged] = self.after[right]
            self.after[left] = row[:lo] + array(row.typecode, boundaries) + row[hi:]


@dataclass(frozen=True)
class TokenAutomaton:
    """The automaton's transition table, indexed by token id and state.

    A transition on a token leads to `targets[token]`. A state has that transition unless `columns[token]` falls in one
    of the excluded ranges in `rows[state]`. `longest` maps each label prefix to the longest token that is a suffix of
    it, and `shorter` maps a token to the next shorter one. Together they enumerate the transitions that can end at a
    given byte.
    """

    labels: list[bytes]
    columns: list[int]
    targets: list[int]
    rows: list[array]
    longest: dict[bytes, int]
    shorter: list[int]

    @classmethod
    def compile(
        cls, vocabulary: Mapping[bytes, int], merges: Iterable[tuple[bytes, bytes]]
    ) -> Self:
        """Build the automaton from merges in descending priority order. Unreachable merges add no transitions."""
        merges = _merges_to_ids(vocabulary, merges)
        labels = [b""] * (max(vocabulary.values()) + 1)
        builder = _AutomatonBuilder(
            [vocabulary[bytes([byte])] for byte in range(256)], merges, len(labels)
        )
        for merge in merges:
            builder.apply_gadget(*merge)

        rows = list(
            {id(row): row for row in (builder.start, *builder.after.values())}.values()
        )
        states = {id(row): state for state, row in enumerate(rows)}
        targets = [
            states.get(id(builder.after.get(token)), NO_STATE)
            for token in range(len(labels))
        ]
        for label, token in vocabulary.items():
            labels[token] = label
        reachable = {labels[token]: token for token in builder.after}

        def find_longest_suffix(text: bytes) -> int:
            return next(
                (
                    reachable[text[n:]]
                    for n in range(len(text))
                    if text[n:] in reachable
                ),
                NO_TOKEN,
            )

        prefixes = {
            label[:length] for label in reachable for length in range(1, len(label) + 1)
        }
        longest = {text: find_longest_suffix(text) for text in prefixes}
        shorter = [find_longest_suffix(label[1:]) for label in labels]
        return cls(labels, builder.columns, targets, rows, longest, shorter)

    def step(self, state: int, token: int) -> int:
        """Return the state reached from `state` on `token`, or NO_STATE if there is no such transition."""
        if state == NO_STATE or not 0 <= token < len(self.labels):
            return NO_STATE
        return (
            NO_STATE
            if bisect_right(self.rows[state], self.columns[token]) % 2
            else self.targets[token]
        )

    def accepts(self, tokens: Iterable[int]) -> bool:
        """Return whether the tokens are the canonical encoding of the word they decode to."""
        return NO_STATE not in accumulate(tokens, self.step, initial=START)

    def encode(self, word: bytes) -> list[int]:
        """Encode `word` as the token ids along its unique path, taking one step per byte.

        Every prefix of the word also has a unique path, so exactly one of the tokens ending at a given byte is a valid
        transition from the state reached at that token's start position.
        """
        labels = self.labels
        columns = self.columns
        rows = self.rows
        longest = self.longest
        state_rows = [rows[START]]
        last_tokens = [NO_TOKEN]
        start = 0
        for end in range(1, len(word) + 1):
            while (token := longest.get(word[start:end])) is None:
                start += 1
            while (
                bisect_right(state_rows[end - len(labels[token])], columns[token]) % 2
            ):
                token = self.shorter[token]
            state_rows.append(rows[self.targets[token]])
            last_tokens.append(token)
        path, end = [], len(word)
        while end:
            path.append(last_tokens[end])
            end -= len(labels[path[-1]])
        return path[::-1]
