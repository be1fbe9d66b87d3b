"""Extract the recipe category from JSON-LD metadata, whose structure varies between sites."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "found"
ABSENT = "absent"
INVALID_JSON = "invalid_json"
PARSE_ERROR = "parse_error"

_END_SENTINEL = "end of document"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it only once however often `func` references it."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def _get_member(value: Column, path: str) -> Column:
    """Return the variant at `path`. JSON null is preserved; only a missing member yields SQL null."""
    return F.try_variant_get(value, path, "variant")


def _is_object(value: Column) -> Column:
    return F.coalesce(F.to_json(value).startswith("{"), F.lit(False))


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value).eqNullSafe("STRING")


def _parse_whole_document(script: Column) -> Column:
    """Parse the script inside a sentinel-terminated array, because Spark ignores text after the first JSON value."""
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), script, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return _evaluate_once(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            _get_member(pair, "$[0]"),
        ),
    )


def _as_text(value: Column) -> Column:
    """Return a string unchanged, an array of strings joined with commas, or null for any other value."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.when(_is_string(value), value.try_cast("string")).when(
        F.forall(items, _is_string),
        F.array_join(F.try_variant_get(value, "$", "array<string>"), ", "),
    )


def jsonld_category(script: Column) -> Column:
    """Extract a struct of `category` and `category_status` from the content of a JSON-LD script element.

    Look for `recipeCategory` in the `@graph` items, then at the top level, and fall back to the first
    graph item's `about.name`. If no category is found, the status distinguishes a missing category (`absent`)
    from malformed JSON (`invalid_json`) and an unexpected structure (`parse_error`).
    """

    def build_result(document: Column, value: Column) -> Column:
        category = _as_text(value)
        is_invalid_graph = _get_member(
            document, '$["@graph"]'
        ).isNotNull() & ~_is_object(_get_member(document, '$["@graph"][0]'))
        status = (
            F.when(script.isNull(), ABSENT)
            .when(script == "", PARSE_ERROR)
            .when(document.isNull(), INVALID_JSON)
            .when(category.isNotNull(), FOUND)
            .when(
                value.isNotNull() | ~_is_object(document) | is_invalid_graph,
                PARSE_ERROR,
            )
            .otherwise(ABSENT)
        )
        return F.struct(category.alias("category"), status.alias("category_status"))

    def extract_category(document: Column) -> Column:
        graph = F.try_variant_get(document, '$["@graph"]', "array<variant>")
        graph_categories = F.filter(
            F.transform(graph, lambda item: _get_member(item, "$.recipeCategory")),
            F.isnotnull,
        )
        value = F.coalesce(
            F.get(graph_categories, 0),
            _get_member(document, "$.recipeCategory"),
            _get_member(document, '$["@graph"][0].about.name'),
        )
        return _evaluate_once(
            value, lambda evaluated: build_result(document, evaluated)
        )

    return _evaluate_once(_parse_whole_document(script), extract_category)
