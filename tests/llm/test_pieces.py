import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.pieces import PieceModel
from tastemill.llm.trie import DoubleArrayTrie
from tests.llm.support import by_id, random_text, runs_on_corpus, texts_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def to_sentencepiece_model(model):
    """Serialise the model's pieces and scores to protobuf and load them as a SentencePiece unigram model."""

    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    normal_pieces = zip(
        model.surfaces.to_pylist()[len(pieces) :], model.scores[len(pieces) :]
    )
    pieces += [
        encode_piece(surface.decode().replace(" ", "▁"), score, 1)
        for surface, score in normal_pieces
    ]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    proto = (
        b"".join(pieces)
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, keep_spaces)
    )
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


@given(
    st.sets(st.text("\0abé", min_size=1, max_size=4), max_size=30),
    st.text("\0abcé", max_size=20),
)
@settings(deadline=None)
def test_trie_search_matches_brute_force(keys, text):
    entries = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data + b"\xff", np.uint8), np.arange(len(data))
    )
    expected = [
        (offset, value)
        for offset in range(len(data))
        for key, value in entries.items()
        if data.startswith(key, offset)
    ]
    assert (
        sorted(pair for indices, values in matches for pair in zip(indices, values))
        == expected
    )


def test_encoding_prefers_highest_scoring_path_over_longest_match():
    pieces = {
        0: ("▁", -1),
        1: ("abc", -2),
        2: ("d", -9),
        3: ("ab", -3),
        4: ("cd", -3),
        5: ("d▁a", -1),
        6: ("b", -1),
    }
    tiny_model = PieceModel.of(pieces, range(10, 266))
    assert tiny_model.encode_texts(pa.array(["abcd", "abcd ab", "é"])).to_pylist() == [
        [0, 3, 4],
        [0, 1, 5, 6],
        [0, 205, 179],
    ]


@runs_on_corpus(queries.piece_encodings)
def test_encodings_score_at_least_as_high_as_sentencepiece(outcome, model, documents):
    reference = to_sentencepiece_model(model)
    encoded = by_id(outcome.rows)
    exact_matches = 0
    for document in documents:
        row = encoded[document["doc_id"]]
        expected = reference.encode(document["text"])
        assert (
            row["round_trip"] and reference.decode(row["token_ids"]) == document["text"]
        )
        assert (
            model.scores[row["token_ids"]].sum() >= model.scores[expected].sum() - 1e-6
        )
        exact_matches += row["token_ids"] == expected
    # SentencePiece sums scores in single precision, so it breaks some near-ties differently.
    assert exact_matches >= 0.8 * len(documents)


@given(
    st.lists(st.none() | st.text() | st.text(" ▁\n\0a😀<s>"), min_size=1, max_size=5)
)
@settings(deadline=None)
def test_arbitrary_text_round_trips(model, texts):
    assert (
        model.decode_ids(model.encode_texts(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_edge_case_rows_round_trip_through_spark(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "  two ▁ spaces "),
        (3, random_text(700_000)),
        (4, "a" * 20_000),
    ]
    docs = texts_table(spark, rows, clashing=("token_ids", "n_tokens"))
    assert_same_rows(
        model.decode(model.encode(docs, keep=("doc_id", "token_ids"))), rows
    )
    assert model.encode(docs.limit(0)).count() == 0


def test_decoding_tolerates_control_tokens_and_invalid_input(model):
    assert model.decode_ids(
        pa.array([[1, 2, None, -5, 10**6], [int(model.byte_ids[0xC3])]])
    ).to_pylist() == ["", "\ufffd"]


def test_segmentation_ties_are_broken_by_longest_last_piece():
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0}
    model = PieceModel.of(dict(enumerate(scores.items(), start=256)), range(256))
    encoded = model.encode_texts(
        pa.array(["ab", "aba", "bab"], pa.large_string())
    ).to_pylist()
    segmentations = [
        [list(scores)[piece_id - 256] for piece_id in ids] for ids in encoded
    ]
    assert segmentations == [["▁", "ab"], ["▁", "a", "ba"], ["▁", "b", "ab"]]
