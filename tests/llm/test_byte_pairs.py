import hashlib
import os
import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.llm import queries
from tastemill.llm.byte_pairs import DEFAULT_TOKENIZER, BytePairCodec
from tastemill.llm.pre_split import find_word_boundaries
from tastemill.llm.token_automaton import TokenAutomaton
from tastemill.sources.tables import literal_table
from tests.llm.support import random_text, runs_on_corpus, texts_table
from tests.support import assert_same_rows

_PIECES = [
    *"' \n\t\r\x1c\x85\xa0\0stmdSa1½.é日🍲́",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def _apply_merges(word, merges):
    """Encode a word with naive BPE, applying each merge in order from left to right."""
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if (tokens[pos], tokens[pos + 1]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    for pair in (tuple(rng.choices(tokens, k=2)) for _ in range(9)):
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        token: 300 + n for n, token in enumerate(tokens[2:])
    }
    automaton = TokenAutomaton.compile(vocabulary, merges)
    for sequence in [
        *product(tokens, repeat=2),
        *(rng.choices(tokens, k=rng.randrange(7)) for _ in range(40)),
    ]:
        merged = _apply_merges(b"".join(sequence), merges)
        assert automaton.encode(b"".join(sequence)) == [
            vocabulary[token] for token in merged
        ]
        assert automaton.accepts(map(vocabulary.get, sequence)) == (
            list(sequence) == merged
        )


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        b"ab": 256,
        b"abc": 257,
    }
    with pytest.raises(ValueError, match="older ones"):
        TokenAutomaton.compile(vocabulary, [(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_PIECES), max_size=12).map("".join)
        | st.text()
        | st.none(),
        max_size=6,
    )
)
def test_ids_match_tokenizers_library_for_arbitrary_text(codec, library, texts):
    packed = codec.encode_texts(pa.array(texts, pa.string()))
    assert packed.to_pylist() == [
        _pack_token_ids(_ids(library, text)) for text in texts
    ]
    assert codec.decode_ids(packed).to_pylist() == [text or "" for text in texts]


def test_pre_tokenization_matches_tokenizers_library_across_unicode(library):
    text = "".join(
        chr(code_point)
        for code_point in range(0x33000)
        if not 0xD800 <= code_point < 0xE000
    )
    utf8_bytes = np.frombuffer(text.encode(), np.uint8)
    lengths = [
        end - start
        for start, end in pairwise(
            np.flatnonzero(
                find_word_boundaries(utf8_bytes, np.array([0, len(utf8_bytes)]))
            )
        )
    ]
    assert lengths == [
        len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_ids_match_tokenizers_library_for_concatenated_vocabulary_tokens(
    codec, library
):
    tokens = random.Random(0).sample(range(50_256), 50_256)
    texts = [
        library.decode(tokens[n : n + 3]).replace(" ", "", n % 4)
        for n in range(0, len(tokens), 3)
    ]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == [
        _pack_token_ids(_ids(library, text)) for text in texts
    ]


@runs_on_corpus(queries.byte_pair_digests)
def test_digests_match_tokenizers_library(tables, outcome, library):
    def compute_digests(text):
        ids = _ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return (
            len(ids),
            hashlib.sha256(_pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    assert outcome.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_same_rows(
        outcome.rows,
        [
            (row["doc_id"], *compute_digests(row["text"]))
            for row in tables.rows("documents")
        ],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, library, packed):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a" * 200_001),
        (5, random_text(400_000)),
    ]
    docs = texts_table(spark, rows, clashing=("token_ids", "n_tokens", "decoded"))
    encoded = codec.encode(docs, keep=("doc_id", "n_tokens"), packed=packed)
    expected = [(key, _ids(library, text)) for key, text in rows]
    assert_same_rows(
        encoded,
        [
            (key, _pack_token_ids(ids) if packed else ids, len(ids))
            for key, ids in expected
        ],
    )
    assert_same_rows(codec.decode(encoded), [(key, text or "") for key, text in rows])
    assert codec.decode(codec.encode(docs.limit(0), packed=packed)).collect() == []


def test_handles_malformed_input(spark, codec, library):
    truncated_char_ids = _ids(library, "🍲")[:-1]
    sequences = [None, [], [64, None, -1, 10**9, 65], [*truncated_char_ids, 50_256]]
    decoded = codec.decode(
        literal_table(
            spark, "doc_id bigint, token_ids array<int>", list(enumerate(sequences))
        )
    )
    assert_same_rows(decoded, list(enumerate(["", "", "ab", "�<|endoftext|>"])))
    assert codec.decode_ids(
        pa.array([_pack_token_ids([64]) + b"\1", None, _pack_token_ids([65])])
    ).to_pylist() == ["a", "", "b"]

    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert codec.encode(docs, decoded=True).first().decoded == "a�b"


@settings(max_examples=100, deadline=None)
@given(st.randoms(use_true_random=False))
def test_batch_encoding_matches_per_word_encoding(rng):
    vocabulary = {bytes([byte]): byte for byte in range(256)}
    tokens = [b"a", b"b"]
    merges = []
    for _ in range(rng.randrange(15)):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append((left, right))
    automaton = TokenAutomaton.compile(vocabulary, merges)
    words = [
        "".join(rng.choice("ab") for _ in range(rng.randrange(70))) for _ in range(6)
    ]
    packed = BytePairCodec(automaton).encode_texts(pa.array(words)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [
        automaton.encode(word.encode()) for word in words
    ]
