import math
import random
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tastemill.functions import jsonld, numbers, text, times
from tastemill.sources.tables import literal_table
from tests.awkward import NBSP

_CASES = {
    numbers.parse_whole: {
        "12": 12,
        " -12.000 ": -12,
        "1.2e1": 12,
        "0e999999999999": 0,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "12.00000000000000000000001": None,
        "0.99999999999999999999": None,
        "1e-999999999": None,
        "12.5": None,
        "40 mins": None,
    },
    numbers.parse_double: {
        "4.5": 4.5,
        ".5e1": 5.0,
        "4,5": None,
        "1d": None,
        "Infinity": None,
        "1e999": None,
    },
    numbers.parse_stars: {
        "Rated 4.6 of 5": 4.6,
        "4,5": 4.0,
        "0": None,
        "none": None,
        "9" * 400: None,
    },
    numbers.parse_count: {
        "1,234 ratings": 1234,
        "0 ratings": 0,
        "no ratings": None,
        "9" * 19: None,
    },
    numbers.round_significant: {
        "4.5": 4,
        "3.5": 4,
        "4.501": 5,
        "37": 40,
        "95": 100,
        "0.35": 0.4,
        "007": 7,
    },
    times.duration_minutes: {
        "1 hour 15 mins": 75,
        "1 to 2 hours": 120,
        "overnight": None,
        "9" * 30 + "min": None,
    },
    text.strip: {f"\t{NBSP}a b\n ": "a b", " ": "", "\N{IDEOGRAPHIC SPACE}豆": "豆"},
    text.display_title: {"🍲" * 40: "🍲" * 40, "🍲" * 41: "🍲" * 40 + "..."},
    text.terms: {
        "5½oz PURÉE, a sun-dried egg_white": [
            "5½oz",
            "purée",
            "sun",
            "dried",
            "egg_white",
        ],
        "": [],
    },
    text.url_host: {
        "HTTP://A.Example:80/x://y": "a.example:80",
        "https://b.example?q": "b.example",
        "/x": "",
    },
}


def _apply(spark, function, dtype, values):
    df = literal_table(spark, f"value {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("function", _CASES)
def test_expected_outputs_and_null_propagation(spark, function):
    cases = _CASES[function] | {None: None}
    assert dict(zip(cases, _apply(spark, function, "string", cases))) == cases


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(3)
    values = [0.0, 5.0, 1e7, -1.25e10, 12345678.5, 1e-4, -2.5e-9] + [
        rng.uniform(0, 10) for _ in range(2000)
    ]
    assert _apply(spark, numbers.plain_decimal, "double", values) == [
        f"{Decimal(repr(v)):f}" for v in values
    ]
    assert (
        _apply(spark, numbers.plain_decimal, "double", [math.nan, -math.inf, None])
        == [None] * 3
    )


def test_clean_ingredients_optionally_strips_punctuation(spark):
    clean_and_strip = partial(text.clean_ingredients, strip_punctuation=True)
    assert _apply(spark, clean_and_strip, "string", ["Sun-dried (2), É"]) == [
        "sundried 2, é"
    ]


def test_jsonld_category_statuses(spark):
    cases = {
        '{"@graph":[{},{"recipeCategory":"Soup"}],"recipeCategory":"Cake"}': (
            "Soup",
            "found",
        ),
        '{"recipeCategory":["Soup","Lunch"]}': ("Soup, Lunch", "found"),
        '{"@graph":[{"about":{"name":"Bread"}}]}': ("Bread", "found"),
        "{}": (None, "absent"),
        None: (None, "absent"),
        "{oops": (None, "invalid_json"),
        '{"@graph":[]}': (None, "parse_error"),
        "[]": (None, "parse_error"),
    }
    assert _apply(spark, jsonld.jsonld_category, "string", cases) == list(
        cases.values()
    )
