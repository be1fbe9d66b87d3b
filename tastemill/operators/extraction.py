"""From crawled pages to typed recipe records.

Each page is read once, in the task that scans it. Only the few matched strings leave that step, and
everything after it is a native expression.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tastemill.functions import jsonld
from tastemill.functions.numbers import (
    first_decimal,
    parse_count,
    parse_stars,
    round_significant,
    shortest_decimal,
)
from tastemill.kernels.markup import Field, PageReader, Selector
from tastemill.kernels.sparse import blocks
from tastemill.operators.cleaning import fill_defaults

# As Python strings, pages take up to four times the bytes that they have in a batch.
_PAGE_BATCH_SIZE = 256

# Where the fields are found in the default page layout.
_RATING_BLOCK = Selector("div", attribute=("data-testid", "recipe-rating"))
RECIPE_LAYOUT = (
    Field("title", Selector("h1", "ssrcss-pbttu9-Heading")),
    Field("total_time", Selector("dd")),
    Field("image", Selector("img", "ssrcss-11yxrdo-Image"), attribute="src"),
    Field(
        "items",
        Selector("li", inside=Selector("ul", "ssrcss-1ynsflq-UnorderedList")),
        every=True,
    ),
    Field("cuisine", Selector("div", "ssrcss-1if1xbo-TagList")),
    Field("json_ld", Selector("script", attribute=("type", "application/ld+json"))),
    Field(
        "tags",
        Selector("a", "ssrcss-jx182a-InlineLink", inside=Selector("dd")),
        every=True,
    ),
    Field("score_text", Selector("span", nth=1, inside=_RATING_BLOCK)),
    Field("count_text", Selector("span", nth=3, inside=_RATING_BLOCK)),
)

# The columns of an extracted record. Here rating_val is the rounded star score, not a count.
RECORD_FIELDS = {
    "title": "string",
    "total_time": "string",
    "image": "string",
    "ingredients": "string",
    "rating_val": "double",
    "rating_count": "bigint",
    "category": "string",
    "cuisine": "string",
    "diet": "string",
    "vegan": "boolean",
    "vegetarian": "boolean",
}

# What the CSV export shows in place of a missing value.
PLACEHOLDERS = {
    "title": "Title Not Found",
    "total_time": "Time Not Found",
    "image": "Image Not Found",
    "ingredients": "Ingredients Not Found",
    "rating_val": "N/A",
    "rating_count": "N/A",
    "cuisine": "Not Listed",
    "diet": "Diet Info Not Found",
}
CATEGORY_PLACEHOLDERS = {
    jsonld.ABSENT: "Not Found (No JSON-LD detected)",
    jsonld.INVALID_JSON: "Not Found (Invalid JSON)",
    jsonld.PARSE_ERROR: "Not Found (Parse Error)",
}


def select_fields(
    pages: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """The `keep` columns of each page and one string, or array of strings, per field of its `html`."""
    carried = pages.select(*keep).schema.fields
    extracted = [
        StructField(f.name, ArrayType(StringType()) if f.every else StringType())
        for f in fields
    ]

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader(fields)
        for batch in blocks(batches, _PAGE_BATCH_SIZE):
            rows = [reader.read(html) for html in batch["html"].to_pylist()]
            result = batch.drop_columns(["html"])
            for position, field in enumerate(fields):
                kind = pa.list_(pa.string()) if field.every else pa.string()
                result = result.append_column(
                    field.name, pa.array([row[position] for row in rows], kind)
                )
            yield result

    return pages.select(*keep, "html").mapInArrow(
        read_pages, StructType(carried + extracted)
    )


def join_texts(texts: str, separator: str = ", ") -> Column:
    """The matches of a field joined into one text; null if there are none."""
    return F.when(F.size(texts) > 0, F.array_join(texts, separator))


def _derived_values() -> Mapping[str, tuple[str, Column]]:
    """Values computed from a layout field: that field's name and the expression."""
    stars = parse_stars(F.col("score_text"))
    rounded = F.when(
        stars.isNotNull(), round_significant(first_decimal(F.col("score_text")))
    )
    return {
        "ingredients": ("items", join_texts("items")),
        "stars": ("score_text", stars),
        "rating_val": ("score_text", rounded),
        "rating_count": ("count_text", parse_count(F.col("count_text"))),
        "category": ("json_ld", F.col("json_ld.category")),
        "category_status": ("json_ld", F.col("json_ld.category_status")),
        "n_tags": ("tags", F.size("tags")),
        "diet": ("tags", join_texts("tags")),
        "vegan": ("tags", F.array_contains("tags", "Vegan")),
        "vegetarian": ("tags", F.array_contains("tags", "Vegetarian")),
    }


def extract(
    pages: DataFrame,
    values: Sequence[str] = tuple(RECORD_FIELDS),
    keep: Sequence[str] = ("page_id",),
    layout: Sequence[Field] = RECIPE_LAYOUT,
) -> DataFrame:
    """One row per page with its `keep` columns and the named recipe `values`; missing ones are null.

    Besides the record's columns and the layout's fields, `values` may name `stars` (unrounded),
    `category_status` and `n_tags`. Only the selectors that the values need are evaluated.
    """
    derived = _derived_values()
    wanted = {name: derived.get(name, (name, F.col(name))) for name in values}
    needed = {source for source, _ in wanted.values()}
    matched = select_fields(
        pages, [field for field in layout if field.name in needed], keep
    )
    if "json_ld" in needed:
        matched = matched.withColumn(
            "json_ld", jsonld.jsonld_category(F.col("json_ld"))
        )
    return matched.select(
        *keep, *(value.alias(name) for name, (_, value) in wanted.items())
    )


def format_for_export(records: DataFrame, keep_cuisine: bool = False) -> DataFrame:
    """Render records that have a `category_status` as the twelve text columns of the CSV export.

    The export format does not list cuisines; `keep_cuisine` writes the extracted one all the same.
    """
    as_text = records.withColumns(
        {
            "rating_val": shortest_decimal(F.col("rating_val")),
            "rating_count": F.col("rating_count").cast("string"),
            "cuisine": F.when(F.lit(keep_cuisine), F.col("cuisine")),
            **{
                flag: F.when(F.col(flag), "True").otherwise("False")
                for flag in ("vegan", "vegetarian")
            },
        }
    )
    reasons = F.create_map(
        *(F.lit(text) for pair in CATEGORY_PLACEHOLDERS.items() for text in pair)
    )
    filled = fill_defaults(
        as_text, {**PLACEHOLDERS, "category": reasons[F.col("category_status")]}
    )
    return filled.select(*RECORD_FIELDS, "url")
