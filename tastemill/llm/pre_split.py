r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

The boundaries match those of the regex
    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
but the computation is vectorized over a chunk of texts by comparing the classes of adjacent characters.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Control characters that Arrow treats as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, looking up only those present in the input."""
    lookup = np.zeros(code_points.max(initial=0) + 1, np.int8)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    characters = pa.array(map(chr, present.tolist()), pa.string())
    masks = [
        np.asarray(check(characters))
        for check in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    lookup[present] = np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER)
    lookup[_SEPARATORS] = _OTHER
    return lookup.take(code_points)


def _split_contractions(
    code_points: np.ndarray, is_text_boundary: np.ndarray, is_word_boundary: np.ndarray
) -> None:
    """Update `is_word_boundary` in place so that a leading apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_boundary[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        (
            is_word_boundary[positions + 1],
            is_word_boundary[positions + 1 + len(suffix)],
        ) = (False, True)


def find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word boundaries over all UTF-8 byte offsets, including the end offset.

    Each span between consecutive `text_offsets` is split independently. The offsets must include both buffer ends.
    """
    code_points = np.frombuffer(
        text_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_char_start = np.append((text_bytes & 0xC0) != 0x80, True)
    byte_mask = np.zeros(len(text_bytes) + 1, bool)
    byte_mask[text_offsets] = True
    is_text_boundary = byte_mask[is_char_start]
    classes = _classify_code_points(code_points)

    is_word_boundary = np.ones_like(is_text_boundary)
    is_word_boundary[1:-1] = classes[1:] != classes[:-1]
    # Split off the last whitespace character before a word. If it is a plain space, attach it to that word.
    is_last_space = (
        (classes[:-1] == _SPACE) & is_word_boundary[1:-1] & ~is_text_boundary[1:-1]
    )
    is_word_boundary[:-2] |= is_last_space
    is_word_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_word_boundary |= is_text_boundary
    _split_contractions(code_points, is_text_boundary, is_word_boundary)
    byte_mask[is_char_start] = is_word_boundary
    return byte_mask
