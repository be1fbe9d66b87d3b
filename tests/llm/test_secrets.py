"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.secrets import SECRET_PATTERNS, mask_secrets, with_secrets
from tests.llm.support import by_id, random_text, texts_table
from tests.support import collect_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_OPAQUE_SECRET = "MadeUp0madeUp1MadeUp2madeUp3MadeUp4+made"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
HIGH_CONFIDENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_high_confidence_spans(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def scan_texts(spark, texts):
    scanned = with_secrets(texts_table(spark, texts))
    rows = by_id(
        scanned.withColumn("masked", mask_secrets(F.col("text"), F.col("secrets"), "#"))
    )
    return [rows[doc_id] for doc_id in range(len(texts))]


def values(row):
    return [
        (finding["kind"], row["text"][finding["value_start"] : finding["end"]])
        for finding in row["secrets"]
    ]


def test_high_confidence_findings_match_reference_regex_scan(
    spark, documents, tmp_path
):
    texts = [row["text"] for row in documents] + [
        None,
        "",
        f"😀é {FAKE_ACCESS_KEY} AKIASHORT AKIA{FAKE_ACCESS_KEY}",
        f"{FAKE_HEX_SECRET} {FAKE_HEX_SECRET[:23]} x{FAKE_HEX_SECRET[:24]}",
        'token=token: abcdefg PassWord\' : "abcdef" apikey=12345 API_KEY=123456',
        "ſecret=abcdefgh toKen=abcdefgh",
        random_text(30_000) + f" secret={FAKE_HEX_SECRET}" * 2000,
    ]
    texts_table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = by_id(queries.secret_spans(spark, str(tmp_path)))
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        expected, row = find_high_confidence_spans(text), actual[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["spans"] == ",".join(expected)
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, *_ in HIGH_CONFIDENCE_PATTERNS
        )


def test_low_confidence_matches_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        f"{FAKE_OPAQUE_SECRET} and pwd=hunter2": [],
        "user=ada at https://db.example.com": [],
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_OPAQUE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_OPAQUE_SECRET}": [
            ("access", FAKE_ACCESS_KEY)
        ],
        f"{FAKE_ACCESS_KEY}\r\n\r\n{FAKE_OPAQUE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        "[a]\nuser=ada\n[b]\npwd=abc\n": [],
        "host: db1:5432\nuser: ada\npassword: a!c": [
            ("host", "db1:5432"),
            ("user", "ada"),
            ("password", "a!c"),
        ],
        "login=ada secret=abcdefgh": [("user", "ada"), ("assign", "abcdefgh")],
        "sql://ada:pw1@db.test/x": [
            ("url_user", "ada"),
            ("url_password", "pw1"),
            ("url_host", "db.test"),
        ],
    }
    rows = scan_texts(spark, list(cases))
    assert {row["text"]: values(row) for row in rows} == cases
    assert [finding["linked_to"] for finding in rows[-1]["secrets"]] == [
        ["url_password"],
        ["url_host", "url_user"],
        ["url_password"],
    ]


def test_redaction_fully_masks_secret_values(spark):
    cases = {
        f'😀 token = "{FAKE_HEX_SECRET}" é': '😀 token = "#" é',
        f"{FAKE_HEX_SECRET} between {FAKE_ACCESS_KEY}": "# between #",
        f"{FAKE_HEX_SECRET}{FAKE_ACCESS_KEY}": "#",
        f"secret=x{FAKE_HEX_SECRET}x.{FAKE_HEX_SECRET}y z": "secret=# z",
        "nothing here": "nothing here",
        None: None,
    }
    assert {
        row["text"]: row["masked"] for row in scan_texts(spark, list(cases))
    } == cases


def test_edge_case_rows_are_scanned_independently(spark):
    rows = [
        (1, f"a {FAKE_HEX_SECRET}"),
        (1, f"a {FAKE_HEX_SECRET}"),
        (1, "clean"),
        (None, FAKE_HEX_SECRET),
        (None, None),
    ]
    docs = texts_table(spark, rows, clashing=("key", "row", "start", "kind", "secrets"))
    scanned = with_secrets(docs)
    assert scanned.columns == docs.columns
    assert sorted(
        [finding["start"] for finding in row["secrets"]]
        for row in collect_rows(scanned)
    ) == [[], [], [0], [2], [2]]
    assert with_secrets(docs.limit(0)).count() == 0


def test_linked_credentials_are_masked_regardless_of_length(spark):
    cases = {}
    for length in 128, 129, 1000, 100_000:
        # Fake tokens whose only uppercase letter and digit are the last two characters.
        token = "z" * (length - 2) + "Q7"
        password = "z!" * (length // 2) + "z" * (length % 2)
        cases[f"client_id=app {token}"] = "client_id=# #"
        cases[f"https://aws:{password}@repo.test/x"] = "https://#:#@#/x"
        cases[f"https://{'u' * length}:pw1@repo.test/x"] = "https://#:#@#/x"
        cases[token] = token
    assert [row["masked"] for row in scan_texts(spark, list(cases))] == list(
        cases.values()
    )


def test_passwords_are_fully_masked(spark):
    key_without_digits = "madeUpMadeUp/madeUpMadeUp/madeUpMadeUpKEY"
    cases = {
        'user=ada password="correct horse battery"': 'user=# password="#"',
        "user=ada passphrase: 'a \\'b\\', c' more": "user=# passphrase: '#' more",
        'token = "correct horse" next': 'token = "#" next',
        "password=Summer2024!#x[yz next": "password=# next",
        f"aws_access_key_id={FAKE_ACCESS_KEY}\naws_secret_access_key={key_without_digits}": (
            "aws_access_key_id=#\naws_secret_access_key=#"
        ),
        "user=ada secretKey=a!c": "user=# secretKey=#",
        "user=ada secretary: Grace": "user=ada secretary: Grace",
        f"host={'a.' * 500}test pwd=abc": "host=# pwd=#",
        f"user=ada\n[{'x' * 100}]\npwd=abc": f"user=ada\n[{'x' * 100}]\npwd=abc",
    }
    assert {
        row["text"]: row["masked"] for row in scan_texts(spark, list(cases))
    } == cases


def brute_force_findings(text, max_distance):
    """Yield the expected findings by comparing all pairs of matches. Only empty lines count as scope boundaries."""
    matches = [
        (match.start(1 if rule.weak else 0), order, match.end(), rule)
        for order, rule in enumerate(SECRET_PATTERNS)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    high_confidence_spans = [
        (start, end) for start, _, end, rule in matches if not rule.weak
    ]
    candidates = [
        (start, end, rule)
        for start, _, end, rule in sorted(matches)
        if not (
            rule.weak
            and any(
                other_start <= start and end <= other_end
                for other_start, other_end in high_confidence_spans
            )
        )
    ]
    for start, end, rule in candidates:
        linked_kinds = {
            other_rule.kind
            for other_start, other_end, other_rule in candidates
            if (rule.role == "secret") != (other_rule.role == "secret")
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            and "\n\n" not in text[min(start, other_start) : max(start, other_start)]
        }
        if (
            linked_kinds
            or not rule.weak
            or (
                rule.kind == "password"
                and any(a <= start < b for a, b in high_confidence_spans)
            )
        ):
            yield rule.kind, start, end, sorted(linked_kinds)


def test_linking_matches_brute_force_on_random_texts(spark):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_SECRET,
        FAKE_HEX_SECRET,
        "user=ada",
        "pwd=a!c",
        "token=abcdefg!",
        'secret="a b"',
        "host: db1",
        "\n\n",
        "é😀",
    ]
    fragments += [
        "sql://ada:pw1@db.test/x",
        "https://example.test",
        random_text(3),
        random_text(7),
        random_text(12),
    ]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(300)]
    for row in collect_rows(with_secrets(texts_table(spark, texts), reach=40)):
        actual = [
            (finding["kind"], finding["start"], finding["end"], finding["linked_to"])
            for finding in row["secrets"]
        ]
        assert actual == list(brute_force_findings(row["text"], 40))
