"""Covering LSH keys: two texts within a small insertion/deletion edit distance are guaranteed to share a key.

A key is the hash of a text filtered to a subset of the alphabet. An edit affects only the keys whose set contains
the edited letter, regardless of its position. The letter sets form a covering design (Pagh, 2016): each letter is
assigned a bit vector, and set v contains the letters whose vector has an odd dot product with v. Any r vectors all
have an even dot product with some v from 1 to 2^(r + 1) - 1, so that many sets tolerate r edits. Partitioning the
alphabet, with one design per partition, tolerates more edits at the cost of less selective keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from tastemill.kernels.hashing import hash_integers
from tastemill.kernels.sparse import find

# (alphabet partitions, bits per letter) for each design. A design tolerates up to partitions * bits - 1 edits.
_DESIGNS = ((1, 7), (2, 5))
MAX_EDITS = max(n_parts * n_bits for n_parts, n_bits in _DESIGNS) - 1

# A key retaining a fraction s of a title's letters collides with another's with probability ~e^(-s * _NATS_PER_TEXT).
_NATS_PER_TEXT = 30.0


def _build_membership_table(n_parts: int, n_bits: int) -> np.ndarray:
    """Build a boolean matrix mapping each (partition, bit vector) assignment to the sets that contain the letter."""
    bit_vectors = np.arange(1, 2**n_bits)
    return np.kron(
        np.eye(n_parts, dtype=bool),
        np.bitwise_count(bit_vectors[:, None] & bit_vectors) % 2 == 1,
    )


def get_covering_set_ids(n_edits: int) -> list[int]:
    """Return letter set ids such that, for any `n_edits` edited letters, at least one set excludes them all."""
    offset = 0
    for n_parts, n_bits in _DESIGNS:
        if n_edits < n_parts * n_bits:
            bits_per_part = [
                len(range(part, n_edits + 1, n_parts)) for part in range(n_parts)
            ]
            return [
                offset + part * (2**n_bits - 1) + n
                for part, bits in enumerate(bits_per_part)
                for n in range(2**bits - 1)
            ]
        offset += n_parts * (2**n_bits - 1)
    raise ValueError(f"No design survives more than {MAX_EDITS} edits")


@dataclass(frozen=True)
class LetterSets:
    """Per-design assignments (`choices`) for the sorted code points in `letters`. Other letters are assigned by hash.

    Any assignment guarantees full recall. A good one makes every set retain a similar fraction of a typical text.
    """

    letters: Sequence[int]
    choices: Sequence[Sequence[int]]

    @classmethod
    def balanced(cls, counts: Mapping[str, int]) -> Self:
        """Greedily assign letters in descending frequency order to minimize the weighted collision probability."""
        total = sum(counts.values())
        assignments = {letter: [] for letter in sorted(counts)}
        for n_parts, n_bits in _DESIGNS:
            membership = _build_membership_table(n_parts, n_bits)
            # Every search uses the first sets of each partition, so they get the highest weights.
            collisions = np.tile(1 / np.arange(1, 2**n_bits), n_parts)
            for letter in sorted(assignments, key=lambda char: -counts[char]):
                candidate_collisions = collisions * np.exp(
                    membership * (-_NATS_PER_TEXT * counts[letter] / total)
                )
                assignments[letter].append(
                    int(candidate_collisions.sum(axis=1).argmin())
                )
                collisions = candidate_collisions[assignments[letter][-1]]
        by_design = [
            [choices[n] for choices in assignments.values()]
            for n in range(len(_DESIGNS))
        ]
        return cls([ord(letter) for letter in assignments], by_design)

    def _kept(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating whether each set contains each code point in `alphabet`."""
        is_known, indices = find(np.array(self.letters, np.uint32), alphabet)
        masks = []
        for salt, (design, known_assignments) in enumerate(
            zip(_DESIGNS, self.choices, strict=True)
        ):
            membership = _build_membership_table(*design)
            assignments = hash_integers(alphabet, salt) % len(membership)
            assignments[is_known] = np.array(known_assignments, np.uint64)[indices]
            masks.append(membership[assignments].T)
        return np.concatenate(masks)

    def keys(self, texts: Sequence[str], set_ids: Sequence[int]) -> np.ndarray:
        """Compute the hash key of each text for each letter set in `set_ids`."""
        offsets = np.cumsum([0, *map(len, texts)])
        alphabet, letter_ids = np.unique(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
            return_inverse=True,
        )
        masks = self._kept(alphabet)
        letter_hashes = hash_integers(alphabet, 1)
        position_hashes = (
            hash_integers(np.arange(np.diff(offsets).max(initial=0)), 2) | 1
        )
        keys = np.empty((len(texts), len(set_ids)), np.uint64)
        for column, set_id in enumerate(set_ids):
            retained = np.flatnonzero(masks[set_id][letter_ids])
            starts = np.searchsorted(retained, offsets)
            positions = np.arange(len(retained)) - np.repeat(
                starts[:-1], np.diff(starts)
            )
            prefix_sums = np.cumulative_sum(
                letter_hashes[letter_ids[retained]] * position_hashes[positions],
                include_initial=True,
            )
            keys[:, column] = hash_integers(np.diff(prefix_sums[starts]), set_id)
        return keys.view(np.int64)
