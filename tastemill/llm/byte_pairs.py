"""Byte-level BPE: encode texts as token ids with a tokenization automaton, and decode them losslessly."""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemill.llm import batches
from tastemill.llm.pre_split import find_word_boundaries
from tastemill.llm.token_automaton import NO_TOKEN, TokenAutomaton
from tastemill.llm.transition_tables import TransitionTables

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_BYTES = 4
_CHUNK_BYTES = 4 * batches.CHUNK_BYTES
# Longer words are too rare to benefit from vectorized encoding.
_MAX_LOCKSTEP_LENGTH = 64


def _byte_alphabet() -> dict[int, int]:
    """Map each code point used in a tokenizer file to its byte. Printable Latin-1, except space, maps to itself."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    return dict(zip(printable, printable)) | dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=256)
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    """Unpack binary token ids into lists, ignoring trailing bytes that do not form a complete id."""
    data, offsets = batches.utf8_bytes(packed)
    counts, remainders = np.divmod(np.diff(offsets), _ID_BYTES)
    ids = (
        np.delete(data, batches.concat_ranges(offsets[1:] - remainders, remainders))
        if remainders.any()
        else data
    )
    return pa.ListArray.from_arrays(batches.lengths_to_offsets(counts), ids.view("<i4"))


@dataclass
class BytePairCodec:
    """BPE tokenizer that encodes regular words with an automaton and matches `special` tokens before pre-tokenization."""

    automaton: TokenAutomaton
    special: dict[bytes, int] = field(default_factory=dict)
    tables: TransitionTables = field(init=False)

    def __post_init__(self) -> None:
        self.tables = TransitionTables.of(self.automaton)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load and compile a `tokenizers` JSON file, by default DEFAULT_TOKENIZER in the TOKENIZER_DIR directory.

        The file's truncation, padding and post-processing settings are ignored.
        """
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        _check_supported(config)
        model = config["model"]
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        regular = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token.encode() not in special
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            TokenAutomaton.compile(
                special | regular, (tuple(map(to_bytes, pair)) for pair in merges)
            ),
            special,
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of each special token, resolving overlaps by leftmost-longest match."""
        buffer = data.tobytes()
        present = sorted(
            (token for token in self.special if token in buffer), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, present)))
        text_spans = pairwise(offsets.tolist()) if present else ()
        return np.array(
            [
                match.span()
                for span in text_spans
                for match in pattern.finditer(buffer, *span)
            ],
            int,
        ).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids."""
        data, offsets = batches.utf8_bytes(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        tokens = np.full(len(data), NO_TOKEN, "<i4")
        is_special = pc.is_in(
            words, pa.array(self.special.keys(), words.type)
        ).to_numpy(zero_copy_only=False)
        needs_fallback = is_special | (ends - starts > _MAX_LOCKSTEP_LENGTH)
        self.tables.encode(data, starts[~needs_fallback], ends[~needs_fallback], tokens)
        for start, word in zip(
            starts[needs_fallback], words.filter(needs_fallback).to_pylist()
        ):
            ids = (
                [self.special[word]]
                if word in self.special
                else self.automaton.encode(word)
            )
            tokens[start : start + len(ids)] = ids
        positions = np.flatnonzero(tokens != NO_TOKEN)
        return _to_binary_array(
            np.searchsorted(positions, offsets) * _ID_BYTES, tokens[positions]
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts as packed token ids. Each distinct word is encoded only once."""
        data, offsets = batches.utf8_bytes(texts)
        starts, ends = self._special_spans(data, offsets).T
        is_boundary = find_word_boundaries(
            data, np.concatenate([offsets, starts, ends])
        )
        is_boundary[batches.concat_ranges(starts + 1, ends - starts - 1)] = False
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(boundaries, data).dictionary_encode()
        ids, word_offsets = batches.utf8_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return _to_binary_array(
            word_offsets[np.searchsorted(boundaries, offsets)], ids
        ).cast(pa.binary())

    def decode_ids(self, sequences: pa.Array) -> pa.Array:
        """Decode a chunk of packed or unpacked id sequences to text by concatenating the automaton's arc labels."""
        labels = pa.array([*self.automaton.labels, b""], pa.large_binary())
        sequences = (
            sequences
            if pa.types.is_list(sequences.type)
            else _unpack_token_ids(sequences)
        )
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(labels) - 1
        data, offsets = batches.utf8_bytes(
            labels.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        text_offsets = offsets[
            batches.lengths_to_offsets(
                pc.list_value_length(sequences).fill_null(0).to_numpy()
            )
        ]
        return pa.array(
            [
                text.decode(errors="replace")
                for text in _to_binary_array(text_offsets, data).to_pylist()
            ],
            pa.string(),
        )

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        packed: bool = False,
        decoded: bool = False,
    ) -> DataFrame:
        """Tokenize the full text of each row, returning the `keep` columns, `token_ids` and `n_tokens`.

        Token ids are an array or, if `packed`, little-endian uint32 binary as read by training data loaders.
        If `decoded` is set, a column of that name holds the decoded text. Null and empty texts produce no tokens, and
        invalid UTF-8 is read as U+FFFD. Runtime is linear in word length, and the leftmost of equal pairs merges
        first. Document ids may be null or duplicated, and empty input returns no rows.
        """

        def encode_chunk(texts: pa.Array) -> list[pa.Array]:
            packed_ids = self.encode_texts(texts)
            id_lists = _unpack_token_ids(packed_ids)
            columns = [
                packed_ids if packed else id_lists,
                pc.list_value_length(id_lists).cast(pa.int64()),
            ]
            return [*columns, self.decode_ids(id_lists)] if decoded else columns

        schema = (
            f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
            + ", decoded string" * decoded
        )
        return batches.map_last_column(
            batches.select_valid_text(docs, *keep), encode_chunk, schema, _CHUNK_BYTES
        )

    def decode(
        self, encoded: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode each row's packed or unpacked `token_ids`, returning the `keep` columns and `text`.

        Special tokens are included in the output. A null sequence decodes to an empty string, null and unknown ids
        are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        df = encoded.select(*keep, "token_ids")
        return batches.map_last_column(
            df, lambda ids: [self.decode_ids(ids)], "text string"
        )
