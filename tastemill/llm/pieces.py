"""Encode text as SentencePiece token IDs using unigram Viterbi search, and decode it losslessly."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemill.llm import batches
from tastemill.llm.trie import DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Score penalty for an out-of-vocabulary character, relative to the least likely piece.
_FALLBACK_PENALTY = 10.0
# This byte never occurs in valid UTF-8, so it terminates every trie traversal.
_STOP_BYTE = 0xFF
_CHUNK_BYTES = 3 * batches.CHUNK_BYTES


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of pieces with log scores, plus 256 byte-fallback pieces for out-of-vocabulary characters.

    Text is prefixed with a space and is not normalized. The trie stores pieces with their space markers replaced by
    spaces, so a literal marker in the input uses byte fallback and round-trips unchanged.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    inseparable: np.ndarray

    @classmethod
    def of(cls, pieces: dict[int, tuple[str, float]], byte_ids: Sequence[int]) -> Self:
        """Build a model from the (text, log score) of each regular piece ID and the IDs of bytes 0 to 255."""
        vocab = {
            text.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece_id, (text, _) in pieces.items()
        }
        vocab_size = max([*pieces, *byte_ids]) + 1
        surfaces = {piece_id: piece for piece, piece_id in vocab.items()} | {
            piece_id: bytes([n]) for n, piece_id in enumerate(byte_ids)
        }
        scores = np.zeros(vocab_size)
        scores[list(pieces)] = [score for _, score in pieces.values()]
        scores[list(byte_ids)] = np.where(
            _is_continuation(np.arange(256)), 0, scores.min() - _FALLBACK_PENALTY
        )
        inseparable = np.tile(_is_continuation(np.arange(256)), 256)
        inseparable[
            [
                first << 8 | second
                for piece in vocab
                for first, second in pairwise(piece)
            ]
        ] = True
        surface_array = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(vocab_size + 1)],
            pa.large_binary(),
        )
        return cls(
            DoubleArrayTrie.of(vocab),
            scores,
            surface_array,
            np.array(byte_ids, np.int32),
            inseparable,
        )

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a SentencePiece model with byte fallback, defaulting to DEFAULT_MODEL in TOKENIZER_DIR.

        Unigram scores are used unchanged. A BPE model stores integer merge ranks instead, which are converted to log
        probabilities using Zipf's law. The resulting token IDs therefore differ from those of standard BPE merging.
        """
        # Optional dependency, needed only to load a model file.
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("The model has no byte pieces to fall back on")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls.of(
            dict(
                zip(ids, zip(model.id_to_piece(ids), scores, strict=True), strict=True)
            ),
            byte_ids,
        )

    def _edges(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice edges as parallel arrays of ascending indices into `starts` and matching piece IDs."""
        matches = list(self.trie.matches(data, starts))
        character_starts = np.flatnonzero(~_is_continuation(data))
        character_sizes = np.diff(character_starts, append=len(data))
        has_piece = np.zeros(len(data), bool)
        size_at = np.repeat(character_sizes.astype(np.int8), character_sizes)
        for length, (start_indices, _) in enumerate(matches[:4], start=1):
            positions = starts.take(start_indices)
            has_piece[positions[size_at.take(positions) == length]] = True
        oov_indices = np.flatnonzero(
            ~np.repeat(has_piece[character_starts], character_sizes).take(starts)
        )
        matches.append((oov_indices, self.byte_ids[data[starts[oov_indices]]]))
        edges = np.concatenate(
            [
                start_indices.astype(np.int64) << 32 | ids
                for start_indices, ids in matches
            ]
        )
        edges.sort()
        return edges >> 32, edges.astype(np.int32)

    def _viterbi(self, words: pa.Array) -> pa.Array:
        """Return the IDs of each word's best segmentation, vectorized across words with one byte position per step."""
        word_bytes, offsets = batches.utf8_bytes(words)
        data = np.insert(word_bytes, offsets[1:], _STOP_BYTE)
        lengths = np.diff(offsets)
        word_starts = offsets[:-1] + np.arange(len(words))
        # Order start positions by offset within the word: all first bytes, then all second bytes, and so on.
        active_counts = len(words) - np.cumsum(np.bincount(lengths))[:-1]
        longest_first = word_starts[np.argsort(-lengths)]
        starts = longest_first.take(
            batches.concat_ranges(0, active_counts)
        ) + np.repeat(np.arange(len(active_counts)), active_counts)
        start_indices, ids = self._edges(data, starts)
        sizes = pc.binary_length(self.surfaces).to_numpy()
        best_scores = np.full(len(data), -np.inf)
        last_piece = np.full(len(data), -1, np.int32)
        best_scores[word_starts] = 0
        for start, end in pairwise(
            np.searchsorted(
                start_indices, batches.lengths_to_offsets(active_counts)
            ).tolist()
        ):
            origins = starts.take(start_indices[start:end])
            pieces = ids[start:end]
            path_scores = best_scores.take(origins) + self.scores.take(pieces)
            targets = origins + sizes.take(pieces)
            improved = (path_scores > best_scores.take(targets)).nonzero()[0]
            targets = targets.take(improved)
            best_scores[targets], last_piece[targets] = path_scores.take(
                improved
            ), pieces.take(improved)
        on_path = np.zeros(len(data), bool)
        positions = word_starts + lengths
        while len(positions):
            on_path[positions] = True
            positions = positions - sizes.take(last_piece.take(positions))
            positions = positions[last_piece.take(positions) >= 0]
        ends = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, np.append(word_starts, len(data))), last_piece[ends]
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts as token IDs.

        Texts are pre-tokenized into words by splitting between bytes that are never adjacent within a piece. No piece
        can span such a boundary, so the best path is unchanged and each distinct word is segmented only once.
        """
        data, offsets = batches.utf8_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + batches.lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids = self._viterbi(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)),
            ids.values,
            mask=texts.is_null(),
        )

    def decode_ids(self, sequences: pa.Array) -> pa.Array:
        """Decode a chunk of token ID sequences to text."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        data, offsets = batches.utf8_bytes(
            self.surfaces.take(
                np.where((ids >= 0) & (ids < len(self.scores)), ids, len(self.scores))
            )
        )
        ends = offsets[
            batches.lengths_to_offsets(
                pc.list_value_length(sequences).fill_null(0).to_numpy()
            )
        ]
        texts = [
            data[start:end].tobytes().decode(errors="replace").removeprefix(" ")
            for start, end in pairwise(ends)
        ]
        return pa.array(texts, pa.string(), mask=sequences.is_null())

    def encode(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), verify: bool = False
    ) -> DataFrame:
        """Tokenize each full text, returning one row per input row with the `keep` columns, `token_ids` and `n_tokens`.

        Empty text yields no tokens; null text yields null `token_ids` and a count of 0. Document IDs may be null or
        duplicated. Ties between segmentations are broken by the longest last piece. With `verify`, the IDs are also
        decoded, and `round_trip` indicates whether the result matches the text. Empty input returns no rows.
        """

        def encode_chunk(texts: pa.Array) -> list[pa.Array]:
            ids = self.encode_texts(texts)
            round_trip_cols = (
                [pc.equal(self.decode_ids(ids), texts).fill_null(True)]
                if verify
                else []
            )
            return [
                ids,
                pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                *round_trip_cols,
            ]

        schema = (
            "token_ids array<int>, n_tokens bigint" + ", round_trip boolean" * verify
        )
        return batches.map_last_column(
            batches.select_valid_text(docs, *keep), encode_chunk, schema, _CHUNK_BYTES
        )

    def decode(
        self, encoded: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode `token_ids`, returning one row per input row with the `keep` columns and `text` (null for null input).

        Space markers become spaces and the leading one is stripped. Control, null and out-of-vocabulary IDs are
        skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return batches.map_last_column(
            encoded.select(*keep, "token_ids"),
            lambda ids: [self.decode_ids(ids)],
            "text string",
        )
